"""Small hand-written alert and zone feeds (made up for the tests)."""

import json
import os

DAY1 = [
    {"id": "feature/A", "type": "Feature",
     "geometry": {"type": "Polygon", "coordinates": [[[-97, 35], [-96.5, 35], [-96.5, 35.25], [-97, 35]]]},
     "properties": {"id": "A", "affectedZones": ["z1", "z2"], "event": "Tornado Warning", "severity": "Extreme",
                    "effective": "2025-03-30T10:00:00-05:00", "onset": "2025-03-30T10:05:00-05:00",
                    "expires": "2025-03-30T10:30:00-05:00", "ends": "2025-03-30T11:00:00-05:00",
                    "undeclared": {"x": 1}}},
    {"id": "feature/B", "geometry": None,
     "properties": {"id": "B", "affectedZones": ["z1", "z1"], "event": "Flood Watch", "severity": "Moderate",
                    "effective": "2025-03-30T22:30:00-05:00", "expires": "2025-03-31T00:30:00-05:00"}},
    {"properties": {"id": "C", "affectedZones": []}},
    {"properties": {"id": "D", "affectedZones": None}},
    {"geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]]]},
     "properties": {"id": "E", "affectedZones": ["z9", None], "event": "Wind Advisory", "severity": "Minor",
                    "effective": "not a time"}},
]

DAY2 = [
    {"properties": {"id": "A", "affectedZones": ["z1", "z2"], "event": "Tornado Warning", "severity": "Extreme",
                    "effective": "2025-03-30T10:00:00-05:00", "replacedBy": "F",
                    "replacedAt": "2025-03-31T12:00:00Z"}},
    {"geometry": {"type": "Polygon",
                  "coordinates": [[[0, 0], [9, 0], [9, 9], [0, 0]], [[5, 1], [6, 2], [6, 1], [5, 1]]]},
     "properties": {"id": "F", "affectedZones": ["z1", "z3"], "event": "Tornado Warning", "severity": "Extreme",
                    "effective": "2025-03-31T12:00:00Z", "expires": "2025-03-31T12:30:00Z"}},
]

ZONES = [
    {"id": "z1", "properties": {"id": "ignored", "name": "North Plain", "state": "OK"}},
    {"id": "z2", "properties": {"name": "South Plain", "state": "OK"}},
    {"id": "z3", "properties": {"name": "Outer Waters", "state": None}},
    {"id": "z4", "properties": {"name": "Quiet Valley", "state": "TX"}},
]


def write_feeds(root: str) -> str:
    """Write the two day files and the zone file as JSON arrays."""
    raw = os.path.join(root, "raw_data")
    os.makedirs(raw, exist_ok=True)
    for name, doc in (("2025-03-30.json", DAY1), ("2025-03-31.json", DAY2), ("zones.json", ZONES)):
        with open(os.path.join(raw, name), "w") as f:
            json.dump(doc, f, indent=1)
    return raw
