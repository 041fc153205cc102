-- Typed history entries with their price and venue.
-- uses: json_history_rows, history_entries
SELECT * FROM json_history_rows JOIN (SELECT url, entry_no, price, was_home FROM history_entries) USING (url, entry_no)
