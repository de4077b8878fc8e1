-- uses: filter_messages
SELECT data AS payload, strlen(data) AS payload_bytes FROM filter_messages
