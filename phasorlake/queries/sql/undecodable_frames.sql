SELECT stream_id, seq, outcome AS reason, hex(frame) AS frame_hex
FROM bound_frames
WHERE outcome != 'record'
