-- The typed records that can be loaded.
-- uses: typed
SELECT * FROM typed WHERE is_object AND NOT is_rejected
