-- uses: message_fields as raw, latest_facts
SELECT * FROM latest_facts
