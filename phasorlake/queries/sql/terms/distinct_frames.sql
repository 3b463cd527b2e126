-- Every frame once.
SELECT DISTINCT ON (stream_id, seq) * FROM checked_frames
