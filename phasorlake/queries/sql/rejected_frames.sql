SELECT stream_id, seq, destination AS reason, hex(frame) AS frame_hex
FROM checked_frames
WHERE NOT intact
