-- uses: message_fields
SELECT * EXCLUDE (payload, deliveries, is_object, json_names, place, sale_id_text) FROM message_fields WHERE is_object
