"""Load plans that convert raw records to typed sales and merge them into the star schema in batches."""
