"""An independent protobuf wire format codec, so that the decoder isn't tested against itself."""

import gzip
import io
import zlib

EVENT_FIELDS = {1: ("delay", int), 2: ("time", int)}
STOP_UPDATE_FIELDS = {
    1: ("stop_sequence", int),
    2: ("arrival", EVENT_FIELDS),
    3: ("departure", EVENT_FIELDS),
    4: ("stop_id", str),
}
TRIP_FIELDS = {
    1: ("trip_id", str),
    3: ("start_date", str),
    5: ("route_id", str),
    6: ("direction_id", int),
}
VEHICLE_FIELDS = {1: ("id", str), 2: ("label", str)}
TRIP_UPDATE_FIELDS = {
    1: ("trip", TRIP_FIELDS),
    2: ("stop_time_update", [STOP_UPDATE_FIELDS]),
    3: ("vehicle", VEHICLE_FIELDS),
}
FEED_FIELDS = {
    1: ("header", {3: ("timestamp", int)}),
    2: ("entity", [{3: ("trip_update", TRIP_UPDATE_FIELDS)}]),
}

VARINT, DELIMITED = 0, 2
FIXED_WIDTHS = {1: 8, 5: 4}


def make_snapshot(feed: dict, **overrides) -> dict:
    """Build a raw snapshot by encoding a decoded feed as its payload."""
    return {**feed, "payload": encode(feed), "fetch_duration_ms": 40, **overrides}


def decoded(snapshot: dict) -> dict:
    """Return the snapshot with its decoded payload fields, or with `decode_error` on failure."""
    payload = snapshot["payload"]
    if payload is None:
        return snapshot | {"decode_error": "no payload"}
    try:
        is_gzipped = payload.startswith(b"\x1f\x8b")
        return snapshot | decode(gzip.decompress(payload) if is_gzipped else payload)
    except (EOFError, OSError, ValueError, zlib.error) as error:
        return snapshot | {"decode_error": repr(error)}


def encode(message: dict, schema: dict = FEED_FIELDS) -> bytes:
    payload = b""
    for field_number, (name, field_type) in schema.items():
        value = message.get(name)
        if value is None:
            continue
        if field_type is int:
            payload += encode_varint(field_number << 3 | VARINT) + encode_varint(
                value % 2**64
            )
        elif field_type is str:
            payload += encode_length_delimited(field_number, value.encode())
        elif isinstance(field_type, list):
            payload += b"".join(
                encode_length_delimited(field_number, encode(item, field_type[0]))
                for item in value
            )
        else:
            payload += encode_length_delimited(field_number, encode(value, field_type))
    return payload


def decode(payload: bytes, schema: dict = FEED_FIELDS) -> dict:
    stream, message = io.BytesIO(payload), {}
    while stream.tell() < len(payload):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if field_number == 0 or wire_type not in (VARINT, DELIMITED, *FIXED_WIDTHS):
            raise ValueError("bad tag")
        if wire_type == VARINT:
            value = _read_varint(stream)
        else:
            value = _read(stream, FIXED_WIDTHS.get(wire_type) or _read_varint(stream))
        name, field_type = schema.get(field_number, (None, None))
        if field_type is int:
            message[name] = value - 2**64 if value >= 2**63 else value
        elif field_type is str:
            message[name] = value.decode()
        elif isinstance(field_type, list):
            message.setdefault(name, []).append(decode(value, field_type[0]))
        elif field_type:
            message[name] = decode(value, field_type)
    return message


def encode_length_delimited(field_number: int, content: bytes) -> bytes:
    return (
        encode_varint(field_number << 3 | DELIMITED)
        + encode_varint(len(content))
        + content
    )


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def _read_varint(stream: io.BytesIO) -> int:
    (byte,) = _read(stream, 1)
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(stream)


def _read(stream: io.BytesIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise EOFError
    return content
