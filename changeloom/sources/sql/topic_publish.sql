-- uses: file_payloads
SELECT payload, strlen(payload) AS payload_bytes FROM file_payloads
