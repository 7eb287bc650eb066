SELECT * FROM cdr_history
