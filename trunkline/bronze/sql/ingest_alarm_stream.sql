-- uses: decoded_messages
SELECT * EXCLUDE (is_object, body_size) FROM decoded_messages
