-- Replays each file's polls one at a time.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY folder_id, file_name ORDER BY poll_id) AS step FROM polls
), replay(folder_id, file_name, step, poll_id, status, held_poll_id, held_stamp) AS (
    SELECT DISTINCT folder_id, file_name, 0::BIGINT, NULL::BIGINT, '', NULL::BIGINT, NULL::VARCHAR FROM polls
    UNION ALL
    SELECT p.folder_id, p.file_name, p.step, p.poll_id,
           CASE WHEN p.file_bytes IS NULL THEN 'ERROR'
                WHEN p.last_modified <> '' AND p.last_modified = r.held_stamp THEN 'CACHE'
                WHEN NOT p.complete THEN 'ERROR'
                ELSE 'DOWNLOADED' END AS outcome,
           if(outcome = 'DOWNLOADED', p.poll_id, r.held_poll_id),
           if(outcome = 'DOWNLOADED', p.last_modified, r.held_stamp)
    FROM replay r
    JOIN numbered p ON p.folder_id = r.folder_id AND p.file_name = r.file_name AND p.step = r.step + 1
)
SELECT poll_id, folder_id, file_name, status, held_poll_id FROM replay WHERE step > 0
