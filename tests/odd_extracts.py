"""Write synthetic extracts with many ties, duplicates, boundary values and malformed strings."""

import random
from datetime import date
from pathlib import Path

from docktide.plans.inputs_sql import NOW
from docktide.sources.extract import SCHEMAS
from tests import builders
from tests.builders import DAY, HOUR, at

STATION_IDS = (
    "",
    " 1",
    "1",
    "10",
    "9",
    "None",
    "é",
    "é",
    "Ａ",
    "\U0001f6b2",
    "500",
    "500",
    "500",
)
MIDNIGHT = NOW - 22 * HOUR
MIDNIGHTS = [MIDNIGHT - days * DAY for days in (0, 4, 7, 30, 180)]
BOUNDARY_TIMESTAMPS = (NOW, NOW - HOUR, MIDNIGHT + 6 * HOUR, *MIDNIGHTS)
OFFSETS_SECONDS = (-7200, -601, -600, -300, -1, 0, 0, 1, 300, 600)
LOAD_DATES = [
    date.fromisoformat(text)
    for text in ("2024-10-31", "2024-11-15", "2024-11-16", "2025-04-27", "2025-04-30")
]
BIKE_TYPES = (
    '[{"mechanical": 2}, {"ebike": 1}]',
    '[{"ebike":3}]',
    '{"ebike":1}',
    "[",
    "",
)
RENTAL_METHODS = ('["CREDITCARD"]', '["KEY", "CREDITCARD"]', '"CREDITCARD"', "[]", "[")
MIXED_TYPE_VALUES = (
    None,
    True,
    False,
    0,
    7,
    -1,
    2**31,
    1.0,
    "",
    "7",
    "[]",
    [],
    ["CREDITCARD"],
    {"a": 1},
)
COUNTERS = (
    "api_calls_total",
    "api_errors_total",
    "messages_produced_total",
    "messages_consumed_total",
    "rows_inserted_total",
    "insertion_errors_total",
)


class EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.pick = self.draw.choice

    def time(self) -> int:
        return self.pick(BOUNDARY_TIMESTAMPS) + self.pick(OFFSETS_SECONDS)

    def raw_station_status(self):
        pick = self.pick
        for _ in range(2_000):
            timestamp = self.time()
            yield builders.make_reading(
                pick(STATION_IDS[:-4] + STATION_IDS[-3:]),
                pick([timestamp] * 30 + [0, NOW + 900 * DAY]),
                pick((-1, 0, 0, 1, 3, 7, 16)),
                pick((-2, 0, 0, 1, 3, 4)),
                timestamp + pick((-5, 0, 0, 600, 601, 7200, 7201)),
                num_bikes_available_types=pick(BIKE_TYPES),
                is_renting=pick((0, 1, 1, 1, 2)),
                ingestion_date=pick(LOAD_DATES),
            )

    def raw_station_info(self):
        pick = self.pick
        for _ in range(400):
            yield builders.make_station_info(
                pick(STATION_IDS[1:]),
                pick(BOUNDARY_TIMESTAMPS) + pick(OFFSETS_SECONDS[3:7]),
                pick(("", "a", "a", "a", "Ａ", "\U0001f6b2")),
                lat=pick((0.0, 48.0, 48.0, 48.004, 48.008, 95.0)),
                lon=pick((0.0, 2.0, 2.0, 2.0)),
                capacity=pick((-1, 0, 10, 10, 10)),
                rental_methods=pick(RENTAL_METHODS),
                ingestion_date=pick(LOAD_DATES),
            )

    def city_zones(self):
        for zone_id in range(12):
            latitudes = self.draw.sample((0.0, 48.0, 48.004, 48.008, 48.01), 2)
            yield builders.zone(
                zone_id, *latitudes, self.pick((0.0, 2.0)), self.pick((2.0, 3.0))
            )

    def entry(self) -> dict:
        base_entry = builders.make_reading(
            self.pick(STATION_IDS), self.time(), self.pick((0, 3)), self.pick((0, 3))
        )
        base_entry = (
            builders.make_station_info(name=self.pick("ab"), stationCode="7")
            | base_entry
        )
        base_entry["num_bikes_available_types"] = [{"mechanical": 1, "ebike": 2}]
        sampled_keys = [
            key
            for key in base_entry
            if key != "ingestion_date" and self.draw.random() < 0.9
        ]
        return {
            key: self.pick([base_entry[key]] * 4 + [self.pick(MIXED_TYPE_VALUES)])
            for key in sampled_keys
        }

    def feed_fetches(self):
        pick = self.pick
        for fetch_id in range(60):
            entries = [
                self.entry(),
                pick(MIXED_TYPE_VALUES),
                self.entry(),
                self.entry(),
            ] * pick((0, 1, 2))
            body = builders.document(*entries, last_updated=pick((NOW, None, "soon")))
            yield builders.call(
                pick([body] * 9 + [body[:-1], body + "x", None, "[]", '{"data": {}}']),
                fetch_id,
                pick((builders.STATUS_URL, builders.INFO_URL, "Status")),
                run_id=fetch_id // 4,
                fetched_at=self.time(),
                http_status=pick([200] * 8 + [None, 500]),
                fetch_error=pick([None] * 8 + ["timeout", ""]),
            )

    def topic_messages(self):
        topics = ("station-status", "station-status", "station-info", "Station-Status")
        for offset in range(300):
            payload = self.pick(
                [self.entry()] * 12 + [None, b"", b"\xff", b"{} {}", b"[]", {}]
            )
            yield builders.message(payload, offset, self.pick(topics)) | {
                "partition_id": offset % 2
            }

    def labels(self, **label_values) -> list:
        return self.draw.sample(sorted(label_values.items()), len(label_values))

    def collector_events(self):
        pick = self.pick
        for event_id in range(200):
            event = {
                "event_id": event_id,
                "run_id": pick((None, 1, 2, 3)),
                "ts": at(NOW - pick((-1, 0, 9.5, 10, 3600, 3601))),
                "metric": pick(
                    (*COUNTERS, "api_response_seconds", "batch_processing_seconds")
                ),
                "labels": pick(
                    ([], self.labels(a1="x", a="y", status=pick(("success", "error"))))
                ),
                "amount": pick((None, 0.01, 0.1, 1.0, 11.0)),
            }
            yield from [event] * pick((1, 2))

    def metric_samples(self):
        pick = self.pick
        series = [(metric, {}) for metric in (*COUNTERS, "buffer_size")]
        bucket_bounds = ("0.1", "2.5", "+Inf", "x")
        series += [("api_response_seconds_bucket", {"le": le}) for le in bucket_bounds]
        for instance in "abc":
            for metric, labels in series:
                timestamp, value, increment = NOW - 1500, 0, 0
                while timestamp < NOW + 30:
                    timestamp += pick(
                        [0, 3.25, 15, 15, 15 - timestamp % 15] * 12 + [301]
                    )
                    increment = pick([increment] * 30 + [0, 0, 2])
                    value = pick([value + increment] * 60 + [0])
                    yield {
                        "metric": metric,
                        "labels": self.labels(
                            instance=instance, status="success", **labels
                        ),
                        "ts": at(timestamp),
                        "sample_value": pick([value] * 20 + [None]),
                    }


def write_edge_case_extracts(spark, output_dir: Path, seed: int = 12) -> str:
    """Write each extract as a Parquet dataset under `output_dir` and return that directory."""
    generator = EdgeCaseRowGenerator(seed)
    for name, schema in SCHEMAS.items():
        df = builders.make_df(spark, schema, getattr(generator, name)())
        df.coalesce(2).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)
