-- One label per stream and batch number.
SELECT DISTINCT stream_id, batch_no, stream_id || '-' || CAST(batch_no AS VARCHAR) AS batch_id FROM offset_commits
