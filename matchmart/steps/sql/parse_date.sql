-- Kickoff texts and their UTC dates.
-- uses: history_entries
SELECT url, entry_no, kickoff_time, timezone('UTC', try_cast(kickoff_time AS TIMESTAMPTZ))::DATE AS kickoff_date
FROM history_entries
