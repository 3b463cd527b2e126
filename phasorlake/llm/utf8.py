"""Incremental UTF-8 decoding, for token streams in which a character can span several tokens."""

from typing import NamedTuple


class _State(NamedTuple):
    """Decoder state: the number of continuation bytes left and the valid range of the next one."""

    missing: int
    least: int = 0x80
    most: int = 0xBF


_BETWEEN_CHARACTERS = _State(0)
_MAX_PARTIAL_BYTES = 3

# Lead byte ranges of well-formed sequences, and the state each range transitions to.
_LEAD_BYTE_RANGES = (
    (0xC2, 0xDF, _State(1)),
    (0xE0, 0xE0, _State(2, least=0xA0)),
    (0xE1, 0xEC, _State(2)),
    (0xED, 0xED, _State(2, most=0x9F)),
    (0xEE, 0xEF, _State(2)),
    (0xF0, 0xF0, _State(3, least=0x90)),
    (0xF1, 0xF3, _State(3)),
    (0xF4, 0xF4, _State(3, most=0x8F)),
)
_STATE_BY_LEAD_BYTE = {
    byte: state
    for first, last, state in _LEAD_BYTE_RANGES
    for byte in range(first, last + 1)
}


def _partial_length(data: bytes) -> int:
    """Return the length of the trailing sequence that is valid so far but incomplete, or 0.

    The state machine resynchronises at every lead byte, so only the last few bytes are scanned.
    """
    state, length = _BETWEEN_CHARACTERS, 0
    for byte in data[-_MAX_PARTIAL_BYTES:]:
        if state.missing and state.least <= byte <= state.most:
            state = _State(state.missing - 1)
            length = length + 1
        else:
            state = _STATE_BY_LEAD_BYTE.get(byte, _BETWEEN_CHARACTERS)
            length = 1
    return length if state.missing else 0


class Utf8Stream:
    """Decoder that emits each character as soon as it is complete. Invalid bytes become U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode the next chunk, buffering any incomplete trailing sequence."""
        data = self._held + data
        boundary = len(data) - _partial_length(data)
        self._held = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder, returning U+FFFD if the stream ended mid-character."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
