SELECT stream_id, seq, outcome, config_seq, block_offsets, expected_size FROM bound_frames
