"""Minimal wire-format encoder and decoder for feed payloads, independent of the protobuf package.

A message is a dict keyed by field number. Lists are repeated fields and ``None`` means unset.
"""

import struct


def encode(message):
    parts = []
    for field_number, values in message.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                parts += [
                    _encode_varint(field_number << 3),
                    _encode_varint(value % 2**64),
                ]
            elif isinstance(value, float):
                parts += [
                    _encode_varint(field_number << 3 | 5),
                    struct.pack("<f", value),
                ]
            elif value is not None:
                body = value.encode() if isinstance(value, str) else encode(value)
                parts += [
                    _encode_varint(field_number << 3 | 2),
                    _encode_varint(len(body)),
                    body,
                ]
    return b"".join(parts)


def feed(at, *entities):
    return encode({1: {1: "2.0", 3: at}, 2: list(entities)})


def stop(stop_id="s1", stop_sequence=1, arrival=None, departure=None):
    """``arrival`` and ``departure`` accept a delay, ``{}`` (event with no delay) or ``None``."""
    events = [
        {1: event} if isinstance(event, int) else event
        for event in (arrival, departure)
    ]
    return {1: stop_sequence, 2: events[0], 3: events[1], 4: stop_id}


def trip_update(*stops, trip_id="t1", route_id="A", direction=1, vehicle_id="v1"):
    trip = {1: trip_id, 5: route_id, 6: direction}
    return {1: "e", 3: {1: trip, 2: list(stops), 3: {1: vehicle_id}}}


def vehicle(vehicle_id="v1", latitude=41.1, longitude=-72.3, status=None, stop_id=None):
    position = {1: latitude, 2: longitude}
    return {
        1: "e",
        4: {1: {5: "A"}, 2: position, 4: status, 7: stop_id, 8: {1: vehicle_id}},
    }


_TRIP = {1: str, 5: str, 6: int}
_DESCRIPTOR = {1: str}
_EVENT = {1: int}
_STOP_SCHEMA = {1: int, 2: _EVENT, 3: _EVENT, 4: str}
_VEHICLE_SCHEMA = {1: _TRIP, 2: {1: float, 2: float}, 4: int, 7: str, 8: _DESCRIPTOR}
_FEED_SCHEMA = {
    1: {3: int},
    2: [{1: str, 3: {1: _TRIP, 2: [_STOP_SCHEMA], 3: _DESCRIPTOR}, 4: _VEHICLE_SCHEMA}],
}


def decode(payload):
    """Decode a feed message, returning ``None`` if the payload is malformed."""
    try:
        return _decode(payload, _FEED_SCHEMA)
    except (IndexError, KeyError, ValueError):
        return None


def get(message, *path, default=None):
    """Return the value at a path of field numbers, or ``default`` if any field on it is unset."""
    for field_number in path:
        if field_number not in message:
            return default
        message = message[field_number]
    return message


def _encode_varint(value):
    low_bits, high_bits = value & 0x7F, value >> 7
    return (
        bytes([low_bits | 0x80]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _read_varint(data, at):
    value = shift = 0
    while data[at] & 0x80:
        value = value | (data[at] & 0x7F) << shift
        shift = shift + 7
        at = at + 1
    return value | data[at] << shift, at + 1


def _decode(data, schema):
    message, pos = {}, 0
    while pos < len(data):
        tag, pos = _read_varint(data, pos)
        field_number, wire_type = tag >> 3, tag & 7
        if wire_type == 0:
            value, pos = _read_varint(data, pos)
        else:
            size, pos = (
                _read_varint(data, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = data[pos : pos + size], pos + size
        if pos > len(data) or field_number == 0:
            raise ValueError("not a message")
        field_type = schema.get(field_number)
        if field_type is int:
            message[field_number] = value - 2**64 if value >= 2**63 else value
        elif field_type is float:
            message[field_number] = struct.unpack("<f", value)[0]
        elif field_type is str:
            message[field_number] = value.decode()
        elif isinstance(field_type, list):
            message.setdefault(field_number, []).append(_decode(value, field_type[0]))
        elif field_type:
            message[field_number] = _decode(value, field_type)
    return message
