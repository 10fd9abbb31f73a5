"""Small synthetic test tables with ties, nulls, duplicates, skewed keys and malformed text."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
TIME = pa.timestamp("us")
# Non-consecutive IDs whose lexicographic order differs from their numeric order.
DELIVERY_IDS = [-1, 2, 10]
# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    'q"t',
    "c,d",
    "x\ny",
    "x\r\ny",
    "b\\",
    "#",
    "Ａ",
    "😀",
]
VALID_NUMBERS = ["1", "2", "2", "+3", "007", " 5\t", "2147483647"]
INVALID_NUMBERS = [
    None,
    "",
    "0",
    "-3",
    "1.5",
    "1e3",
    "2147483648",
    "\x015",
    "５",
    "n/a",
]
# Covers midnight, a month boundary, and an hour that daylight saving skips in some time zones.
TIMESTAMPS = [
    start + timedelta(minutes=minutes)
    for start in (datetime(2026, 2, 28, 23, 50), datetime(2026, 3, 8, 1, 55))
    for minutes in (0, 4.99999, 5, 10, 35, 70)
]


def write_edge_case_tables(folder: Path, seed: int, empty: bool = False) -> str:
    generator = _TableGenerator(random.Random(seed))
    for name in (name for name in vars(_TableGenerator) if not name.startswith("_")):
        table = getattr(generator, name)()
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    return str(folder)


def _to_arrow_table(rows, **dtypes) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(dtypes, row)) for row in rows], pa.schema(dtypes)
    )


class _TableGenerator:
    def __init__(self, rng: random.Random):
        self._random, self._pick = rng, rng.choice

    def _draw(self, size: int, **columns) -> pa.Table:
        """Sample ``size`` rows from each column's candidate values, then duplicate 10% of them."""
        table = pa.table(
            {
                name: pa.array(self._random.choices(values, k=size), dtype)
                for name, (dtype, values) in columns.items()
            }
        )
        return pa.concat_tables([table, table.slice(0, size // 10)])

    def clickstream(self):
        pages = [*EDGE_CASE_STRINGS, *(f"p{i}" for i in range(40))]

        def sample_rows(size, counts, deliveries):
            return self._draw(
                size,
                curr_title=(TEXT, [*pages, *["Apache_Spark"] * 12, "apache_spark"]),
                prev_title=(TEXT, [*pages[:-5], "Apache_Spark", *["hub"] * 20]),
                n=(TEXT, counts),
                curr_id=(LONG, [None, -1, 2**62]),
                prev_id=(LONG, [None, 7]),
                link_type=(TEXT, EDGE_CASE_STRINGS),
                delivery=(INT, deliveries),
            )

        tables = [
            sample_rows(160, VALID_NUMBERS, [*DELIVERY_IDS, 11]),
            sample_rows(20, INVALID_NUMBERS, [10]),
        ]
        return pa.concat_tables(tables)

    def baby_names(self):
        def sample_rows(size, years, counts, deliveries):
            return self._draw(
                size,
                birth_year=(TEXT, years),
                first_name=(TEXT, EDGE_CASE_STRINGS),
                county=(TEXT, [None, "", "north", "north"]),
                sex=(TEXT, [None, "F", "F", "M"]),
                name_count=(TEXT, counts),
                delivery=(INT, deliveries),
            )

        years = ["2018", "2020", "2021", " 2021", "+2022", "002024"]
        return pa.concat_tables(
            [
                sample_rows(400, years, VALID_NUMBERS, [*DELIVERY_IDS, 11]),
                sample_rows(10, ["2025"], VALID_NUMBERS, [2]),
                sample_rows(
                    30,
                    [None, "2021", "2147483647", "20/21"],
                    ["4", "4", *INVALID_NUMBERS],
                    [10],
                ),
            ]
        )

    def landing_lines(self):
        json_lines = [
            '{"curr_title": "a\\u00e9\\n", "n": 7, "prev_title": null}',
            '{"n": "1", "n": null, "N": 2, "a.b": true, "": 1, "line_no": 3}',
            ' {"n": {"z": 1, "b": [1, "x"]}, "geo": {"zone": "z"}, "tags": []} ',
            '{"geo": null, "tags": [1], "looks": "{}", "mixed": [1], "Ａ": 1, "😀": 1}',
            '{"looks": {"a": 1}, "mixed": {"a": 1}, "never": null, "n": 12345678901234567890}',
            *(
                "{}",
                "",
                " ",
                "null",
                "[{}]",
                '"text"',
                '{"n": 1',
                '{"n": 1} x',
                '{"n": 1}{"n": 2}',
            ),
        ]
        csv_lines = [
            "2021,Ann,x,F,3",
            '2021,"A ""B"", C", x ,"",',
            ",,,,",
            "",
            "1,2",
            "1,2,3,4,5,6",
        ]
        csv_lines += ['1,a"b,3,4,5', '1,"a"b,3,4,5', '1,"ab,3,4,5', '1,2,3,4,"5']
        headers = [
            "Year,First Name,County,Sex,Count",
            '" COUNT!","first,name",note,SEX,year',
        ]
        headers += ["year,Year,a,b,c", "count,year", 'year,"sex,a,b,c', None]
        files = {f"j{i}.json": self._random.sample(json_lines, 11) for i in range(4)}
        files |= {f"c{i}.csv": [header, *csv_lines] for i, header in enumerate(headers)}
        files |= {"other.JSON": json_lines, "other.txt": csv_lines}
        rows = [
            (name, line_no, line, self._pick(DELIVERY_IDS))
            for name, content in files.items()
            for line_no, line in enumerate(content, 1)
            if line is not None
        ]
        self._random.shuffle(rows)
        return _to_arrow_table(
            rows, source_file=TEXT, line_no=LONG, raw_line=TEXT, delivery=INT
        )

    def user_changes(self):
        def sample_rows(size, user_ids, operations, sequence_nums):
            return self._draw(
                size,
                user_id=(LONG, user_ids),
                user_name=(TEXT, EDGE_CASE_STRINGS),
                city=(TEXT, [None, "", "x\ny", "Ａ", "😀", "😀", "😀"]),
                operation=(TEXT, operations),
                sequence_num=(
                    LONG,
                    [None, *(seq * 2 * 10**9 for seq in sequence_nums)],
                ),
                changed_at=(TIME, [None, *TIMESTAMPS]),
                delivery=(INT, DELIVERY_IDS),
            )

        operations = [None, "INSERT", *["UPDATE"] * 6, "DELETE", "delete"]
        changes = sample_rows(
            300, [None, *[1] * 20, *range(40)], operations, range(-2, 30)
        )
        return pa.concat_tables(
            [changes, sample_rows(4, [None, 1], ["TRUNCATE"], range(15, 26))]
        )

    def page_hits(self):
        def sample_rows(size, page_ids, titles, counts, deliveries):
            return self._draw(
                size,
                hit_id=(LONG, [1, 2]),
                hit_time=(
                    TIME,
                    [
                        None,
                        datetime(2012, 1, 1),
                        datetime(1969, 5, 1, 1, 1),
                        *TIMESTAMPS,
                    ],
                ),
                user_id=(LONG, [None, 1, 1, 2, 99]),
                current_page_id=(LONG, page_ids),
                current_page_title=(TEXT, titles),
                hit_count=(INT, counts),
                delivery=(INT, deliveries),
            )

        return pa.concat_tables(
            [
                sample_rows(
                    200, [1, 2], ["", "Ａ", "😀"], [1, 2**31 - 1], DELIVERY_IDS
                ),
                sample_rows(30, [None, 1, 2, 3], [None, None, "a"], [1], [2]),
                sample_rows(30, [None, 1, 4], [None], [None, 0, -1, 1], [10, 11]),
            ]
        )

    def run_events(self):
        event_types = [
            "create_update",
            "update_progress",
            "flow_definition",
            "user_action",
            "other",
        ]
        event_types += ["flow_progress", "autoscale", "cluster_resources"] * 3
        # These start events tie with others on time and win the ID tiebreak; one has no update ID.
        rows = [
            (
                f"z{workflow}",
                TIMESTAMPS[-1],
                "create_update",
                (workflow, update, None),
                None,
                2,
            )
            for workflow, update in (("wf-main", "e"), ("w1", "f"), ("w2", None))
        ]
        flow_json = json.dumps(
            {"flow_definition": {"output_dataset": "traffic.gold_summary"}}
        )
        for name in ("wf-main", "w1"):
            rows.append(
                (
                    name,
                    TIMESTAMPS[0],
                    "flow_definition",
                    (name, "a", None),
                    flow_json,
                    2,
                )
            )
        for update, failures in zip("abcdefg", [1, 2, 3, 2, 2, 50, 0]):
            make_expectation = {
                "name": "s",
                "dataset": "d1",
                "passed_records": 99,
                "failed_records": failures,
            }
            details = json.dumps(
                {
                    "flow_progress": {
                        "data_quality": {"expectations": [make_expectation]}
                    }
                }
            )
            event_time = TIMESTAMPS[0 if update < "e" else 3]
            rows.append(
                (update, event_time, "flow_progress", ("w1", update, None), details, 2)
            )
        for i in range(900):
            event_type, workflow = self._pick(event_types), self._pick(
                [None, "wf-main", "wf-main", "w1", "w2"]
            )
            update = self._pick([None, *"abcdeeffg"])
            origin = self._pick(
                [None, *[(workflow, update, self._pick([None, "flow"]))] * 30]
            )
            event_time = self._pick(
                TIMESTAMPS[:3] if update in tuple("abcd") else TIMESTAMPS[3:]
            )
            payload = json.dumps({event_type: self._payload(event_type)})
            details = self._pick(
                [None, payload[:-1], payload + " x", "[]", *[payload] * 25]
            )
            rows.append(
                (
                    f"e{i}",
                    event_time,
                    event_type,
                    origin,
                    details,
                    self._pick(DELIVERY_IDS),
                )
            )
        origin = pa.struct(
            dict.fromkeys(["workflow_id", "update_id", "flow_name"], TEXT)
        )
        event_fields = {"event_id": TEXT, "event_time": TIME, "event_type": TEXT}
        return _to_arrow_table(
            rows, **event_fields, origin=origin, details=TEXT, delivery=INT
        )

    def _payload(self, event_type: str) -> dict:
        numbers = [None, 0, 2, 7, 0.25, 1.5, "3", "0.5", "1e1", "unknown", "NaN", True]
        counters = [None, 0, 0, 1, 5, 40, 2**33, "4", 2.0]
        datasets = [None, "traffic.gold_summary", 'é"', *(f"d{i}" for i in range(45))]

        def sample_fields(**candidates) -> dict:
            included_fields = (
                name for name in candidates if self._random.random() < 0.95
            )
            return {name: self._pick(candidates[name]) for name in included_fields}

        def sample_expectation() -> dict:
            rule = {"name": [None, "r", "r", "R"], "dataset": datasets[:4]}
            return sample_fields(
                **rule, passed_records=counters, failed_records=counters
            )

        expectations = [sample_expectation() for _ in range(self._pick([0, 3, 6]))]
        inputs = self._random.choices(datasets, k=self._pick([0, 1, 2]))
        statuses = [
            None,
            "RESIZING",
            "RESIZING",
            "SUCCEEDED",
            "PARTIALLY_SUCCEEDED",
            "FAILED",
            "x",
        ]
        metrics = [
            "avg_task_slot_utilization",
            "num_executors",
            "optimal_num_executors",
        ]
        return {
            "create_update": {
                "runtime_version": sample_fields(dbr_version=[None, "7.1", "7.10", ""])
            },
            "update_progress": sample_fields(state=[None, "COMPLETED", "FAILED"]),
            "flow_definition": sample_fields(
                output_dataset=[*datasets, *datasets[1:2] * 3],
                input_datasets=[None, *[inputs] * 9],
            ),
            "flow_progress": {
                "data_quality": sample_fields(expectations=[None, *[expectations] * 9])
            },
            "autoscale": sample_fields(
                status=statuses, requested_num_executors=numbers
            ),
            "cluster_resources": sample_fields(
                state=EDGE_CASE_STRINGS, **dict.fromkeys(metrics, numbers)
            ),
            "user_action": sample_fields(
                action=[None, "START", "start"], user_name=EDGE_CASE_STRINGS
            ),
        }.get(event_type, {})

    def markets(self):
        times = [
            "1/1/2010 11:59:59 PM",
            "1/2/2010 12:00:00 am",
            "03/08/2026 02:5:9 AM",
            None,
            "",
        ]
        times += [
            "2/30/2019 1:00:00 PM",
            "1/2/2019 13:00:00 PM",
            " 1/2/2019 1:00:00 PM",
        ]
        text_cols = (
            "market_name website location_name state_name facebook twitter".split()
        )
        return self._draw(
            200,
            market_id=(LONG, [*[1] * 30, *range(60)]),
            **dict.fromkeys(text_cols, (TEXT, [*EDGE_CASE_STRINGS, *[None] * 6, "\t"])),
            youtube=(TEXT, [None]),
            update_time=(TEXT, times),
        )

    def quality_rules(self):
        rules = [
            ("has site", "WEBSITE <> ''", "validity"),
            ("has_state", "state_name IS NOT NULL", "validity"),
            ("has_name", "length(market_name) > 1", "Validity"),
        ]
        return _to_arrow_table(rules, rule_name=TEXT, constraint_sql=TEXT, tag=TEXT)

    def validation_copy(self):
        return self._draw(90, **self._records())

    def report_rows(self):
        return self._draw(90, pk=(LONG, [None, None, *range(70)]), **self._records())

    def _records(self) -> dict:
        return {
            "record_key": (LONG, [None, *[0] * 25, *range(50)]),
            "amount_cents": (LONG, [None, 0, -5, 5]),
            "delivery": (INT, DELIVERY_IDS),
        }
