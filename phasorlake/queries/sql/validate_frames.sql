SELECT stream_id, seq, hex(frame) AS frame_hex FROM checked_frames WHERE intact
