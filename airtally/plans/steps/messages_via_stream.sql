SELECT * FROM cdr_messages
