-- uses: filter_messages
SELECT capture_id, frame_no, hex(encode(data)) AS value_hex FROM filter_messages
