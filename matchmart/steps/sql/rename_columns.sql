-- History entries under the model's names, with texts unconverted.
-- uses: history_entries
SELECT * FROM history_entries
