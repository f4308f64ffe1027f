SELECT unnest([
    'dim_date', 'dim_customer', 'dim_seller', 'dim_product', 'dim_store', 'dim_supplier', 'fact_sales'
]) AS table_name
