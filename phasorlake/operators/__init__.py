"""DataFrame operators over device traffic: bytes, frames, configurations and records."""
