"""Small hand-made inputs. All flights, codes and registrations are made up for the tests."""

# Eight events: an early departure, a zone offset, a reused id, a window edge,
# nanoseconds, an exact duplicate, a bad timestamp and a status in the wrong case.
GOLDEN_EVENTS = [
    '{"flight_id":"EM100","airline":"Emirates","origin":"DXB","destination":"ZRH","scheduled_departure":"2024-01-01T10:00:00Z","actual_departure":"2024-01-01T10:30:00Z","status":"departed","aircraft":{"model":"Boeing 777","registration":"A6-EA"}}',
    '{"flight_id":"EM101","airline":"Emirates","origin":"DXB","destination":"ZRH","scheduled_departure":"2024-01-01T10:04:59Z","actual_departure":"2024-01-01T09:54:59Z","status":"departed","aircraft":{"model":"Boeing 777","registration":"A6-EA"}}',
    '{"flight_id":"SW200","airline":"SWISS","origin":"ZRH","destination":"DXB","scheduled_departure":"2024-01-01T14:00:00+04:00","actual_departure":"2024-01-01T10:01:30Z","status":"departed","aircraft":{"model":"Boeing 777","registration":"A6-EA"}}',
    '{"flight_id":"EM100","airline":"Emirates","origin":"DXB","destination":"ZRH","scheduled_departure":"2024-01-01T10:05:00Z","actual_departure":null,"status":"cancelled","aircraft":{"model":"Boeing 777","registration":"A6-EA"}}',
    '{"flight_id":"QA300","airline":"Qatar Airways","origin":"DOH","destination":"LHR","scheduled_departure":"2024-01-01T10:00:00.900000001+00:00","actual_departure":"2024-01-01T10:01:00.100000001+00:00","status":"departed","aircraft":{"model":"Boeing 777","registration":"A6-EA"}}',
    '{"flight_id":"LU400","airline":"Lufthansa","origin":"FRA","destination":"JFK","scheduled_departure":"2024-01-01T23:50:00Z","actual_departure":null,"status":"cancelled","aircraft":{"model":"Boeing 777","registration":"A6-EA"}}',
    '{"flight_id":"LU400","airline":"Lufthansa","origin":"FRA","destination":"JFK","scheduled_departure":"2024-01-01T23:50:00Z","actual_departure":null,"status":"cancelled","aircraft":{"model":"Boeing 777","registration":"A6-EA"}}',
    '{"flight_id":"AI500","airline":"Air France","origin":"CDG","destination":"MAD","scheduled_departure":"soon","actual_departure":"2024-01-01T10:00:00Z","status":"Cancelled","aircraft":{"model":"Boeing 777","registration":"A6-EA"}}',
]

GOLDEN_DELAYS = [30.0, -10.0, 1.5, None, 1.0, None, None, None]

# Payloads that the two counters treat differently: (payload, fixed origin,
# fixed destination, validating route).
DIRTY_PAYLOADS = [
    ('{"origin":"DXB","destination":"ZRH"}', "DXB", "ZRH", "DXB-ZRH"),
    ('{"destination":"ZRH","origin":"DXB","gate":"A1"}', "DXB", "ZRH", "DXB-ZRH"),
    ('{"origin":"ZRH","destination":"DXB"}', "ZRH", "DXB", "ZRH-DXB"),
    ('{"origin":"DXB"}', "DXB", None, "invalid"),
    ('{"origin":null,"destination":"ZRH"}', None, "ZRH", "null-ZRH"),
    ('{"origin":7,"destination":true}', "7", "true", "7-true"),
    ('{"origin":{"code":"DXB"},"destination":"ZRH"}', '{"code":"DXB"}', "ZRH", "-ZRH"),
    ('{"origin":"","destination":"ZRH"}', "", "ZRH", "-ZRH"),
    ('{"origin":"A-B","destination":"C"}', "A-B", "C", "A-B-C"),
    ('{"origin":"A","destination":"B-C"}', "A", "B-C", "A-B-C"),
    ('{"origin":"dxb","destination":"ZRH"}', "dxb", "ZRH", "dxb-ZRH"),
    ("{}", None, None, "invalid"),
    ("not json", None, None, "invalid"),
    (None, None, None, "invalid"),
]
