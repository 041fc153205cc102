-- The history entries of each current player document, with times and indices as text.
-- uses: api_documents
WITH entries AS (
    SELECT url, (generate_subscripts(history, 1) - 1)::INTEGER AS entry_no, unnest(history) AS entry
    FROM (SELECT url, json_extract(document, '$.history[*]') AS history
          FROM api_documents WHERE source_table = 'player_docs' AND is_current AND verdict = 'ok')
), fields AS (
    SELECT url, entry_no,
           list_transform(
               json_extract(entry, ['element', 'fixture', 'opponent_team']),
               lambda field: try_cast(regexp_extract(field::VARCHAR, '^-?\d+$') AS BIGINT)) AS ids,
           list_transform(
               json_extract(entry, ['round', 'total_points', 'minutes', 'goals_scored', 'assists', 'clean_sheets',
                                    'goals_conceded', 'own_goals', 'penalties_saved', 'penalties_missed',
                                    'yellow_cards', 'red_cards', 'saves', 'bonus', 'bps', 'selected', 'value']),
               lambda field: try_cast(regexp_extract(field::VARCHAR, '^-?\d+$') AS INTEGER)) AS n,
           json_extract_string(entry, ['kickoff_time', 'influence', 'creativity', 'threat', 'ict_index']) AS t,
           json_extract(entry, 'was_home')::VARCHAR AS venue
    FROM entries
)
SELECT url, entry_no, ids[1] AS player_id, ids[2] AS fixture_id, ids[3] AS opponent_id,
       n[1] AS gw, n[2] AS points, n[3] AS minutes, n[4] AS goals_scored, n[5] AS assists, n[6] AS clean_sheets,
       n[7] AS goals_conceded, n[8] AS own_goals, n[9] AS penalties_saved, n[10] AS penalties_missed,
       n[11] AS yellow_cards, n[12] AS red_cards, n[13] AS saves, n[14] AS bonus, n[15] AS bps, n[16] AS selected,
       t[1] AS kickoff_time, t[2] AS influence, t[3] AS creativity, t[4] AS threat, t[5] AS ict_index,
       n[17] AS price, CASE venue WHEN 'true' THEN true WHEN 'false' THEN false END AS was_home
FROM fields
