-- Every transaction with its terminal's type and city at the time.
SELECT trans_id, trans_date, terminal, terminal_type, terminal_city, terminal_status FROM located_transactions
