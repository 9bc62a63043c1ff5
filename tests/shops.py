"""Small shop datasets for tests. All names, orders and log lines are synthetic, and many are deliberately malformed."""

import datetime as dt
import itertools
import random
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.sources.schemas import SCHEMAS

_offsets = itertools.count(1)


def add_rows(folder: Path | str, table: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    schema = to_arrow_schema(SCHEMAS[table])
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    # Write to a temporary file and rename it, so a stream watching the folder never reads a partial file.
    pq.write_table(arrow_table, path / "_writing")
    (path / "_writing").rename(path / f"part-{len(list(path.iterdir())):04}.parquet")


def write_shop(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        add_rows(folder, table, tables.get(table, ()))
    return str(folder)


def at(day_and_time: str) -> dt.datetime:
    """Return a timestamp in March 2024, e.g. ``at("13 23:59:59")``."""
    return dt.datetime.fromisoformat(f"2024-03-{day_and_time}")


def make_message(
    ts: dt.datetime | str,
    value: str | None,
    key: str | None = None,
    topic: str = "a",
    part: int = 0,
) -> tuple:
    return (
        topic,
        part,
        next(_offsets),
        at(ts) if isinstance(ts, str) else ts,
        key,
        value,
    )


def login_line(
    user: str,
    action: str = "login",
    level: str = "INFO",
    client: str = "pc",
    day: str = "2024-03-13",
) -> str:
    return f"{day} 08:00:00,000 - account - {level} - {action} status:done,name:{user},{client}"


def signup_line(user: str, level: str = "INFO") -> str:
    return f"2024-03-13 08:00:00,000 - account - {level} - register status:done,name:{user},client:pc"


def cpu_line(percent: object) -> str:
    return f"08:00:00 AM  all  {percent} 0.00 1.00 0.00 0.00 9.00"


def memory_line(percent: object, free: object = 600) -> str:
    return f"08:00:00 AM {free} 400 {percent} 0 0 0 0 0 0 0"


def disk_line(tps: object) -> str:
    return f"08:00:00 AM {tps} 2.00 4.00 unchecked unchecked"


def network_line(kilobytes: object) -> str:
    return f" 08:00:00 AM eth0 100.00 7.00 {kilobytes} {kilobytes} 0 0 0 "


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with skewed keys, nulls, duplicates, confusable text, invalid dates and boundary timestamps."""
    rng = random.Random(seed)

    def sample_value(common: list, *edge_cases: object) -> object:
        return rng.choice(edge_cases if rng.random() < 0.15 else common)

    def make_rows_with_duplicates(count: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 10)

    def make_messages(
        count: int, ts_factory, value_factory, key_factory=lambda: None
    ) -> list[tuple]:
        records = make_rows_with_duplicates(
            count, lambda: (ts_factory(), value_factory(), key_factory())
        )
        return [
            make_message(
                *record, topic=rng.choice("aab"), part=rng.choice([0, 0, 1, 9])
            )
            for record in records
        ]

    confusable_names = ["u1", "U1", "", "\u00e9", "e\u0301", "\uff5a", "\U0001f600"]
    usernames = ["guest"] * 8 + confusable_names + [f"u{n}" for n in range(2, 12)]
    product_ids = (
        ["42"] * 8
        + ["1043", "818", "", " 42", "042", "\uff5a", "\U0001f600"]
        + [f"p{n}" for n in range(10)]
    )
    first_day = dt.date(2024, 1, 28)
    days = [
        f"{first_day + dt.timedelta(n):%Y%m%d}"
        for n in (0, 1, 2, 5, *range(22, 36), *range(38, 46), 45, 45)
    ]
    order_days = {f"o{n}": rng.choice(days) for n in range(150)} | {"": "20240313"}
    order_ids = ["o0"] * 40 + list(order_days)

    def sample_day(default_day: str | None = None) -> str | None:
        invalid_days = [
            None,
            "",
            "20240230",
            "2024-03-13",
            "20240313 ",
            "20240313\n",
            "00000101",
            "\uff120240313",
        ]
        return sample_value(
            [default_day] if default_day else days, *invalid_days, *days[-8:]
        )

    def sample_user() -> str | None:
        return sample_value(usernames, None, " u1")

    def sample_client() -> str | None:
        return sample_value(
            ["pc", "iOS", "android"], None, "", "ios", "PC", "pc ", "web"
        )

    def sample_level() -> str:
        return sample_value(["INFO"] * 5 + ["ERROR"], "WARN", "info", "error")

    def make_order_header() -> tuple:
        order_id = rng.choice(order_ids[36:])
        return (
            sample_value([order_id], None, order_id, order_id),
            sample_user(),
            sample_client(),
            sample_day(order_days[order_id]),
        )

    def make_order_line() -> tuple:
        order_id = rng.choice(order_ids)
        position = sample_value([1, 2, 3, 4, 5], None, 2**31 - 1)
        return (
            sample_value([order_id], None, order_id),
            sample_value(product_ids, None, "unlisted"),
            position,
            sample_day(order_days[order_id]),
        )

    def sample_boundary_ts() -> dt.datetime:
        start = at(
            rng.choice(
                [
                    "06 23:30",
                    "09 23:30",
                    "10 04:30",
                    "10 15:30",
                    "11 03:30",
                    "12 23:30",
                    "13 23:30",
                ]
            )
        )
        minutes = rng.choice([0, 10, 20, 29, 30, 30, 30, 31, 35, 40, 70, 100, 150])
        return start + dt.timedelta(
            minutes=minutes,
            seconds=sample_value([0], 10, 30),
            microseconds=sample_value([0], -1, 1),
        )

    def make_order_payload() -> str | None:
        order_id = rng.choice(order_ids[30:60] + [""])
        product_id = sample_value(product_ids, "unlisted")
        payload = f"{order_id},{product_id},{sample_value(['1', '2', '3'], '01', 'n/a', '1234567890', '-1')}"
        return sample_value(
            [payload],
            None,
            "",
            ",,,",
            order_id,
            f"{order_id},{product_id},",
            f"{payload},x",
            f"{payload},,",
            f"{payload}\n",
        )

    def maybe_corrupt(payload: str) -> str | None:
        variants = [
            payload.replace("name:", "name: "),
            payload.replace(",name", ", name"),
            payload.replace(",name", " ,name"),
        ]
        return sample_value(
            [payload],
            None,
            "",
            " ",
            payload[:30],
            f"{payload},,",
            f"{payload}: ",
            *variants,
        )

    def make_login_payload() -> str | None:
        action = sample_value(
            ["login", "login", "login", "logout"], "LOGIN", "Logout", "refresh"
        )
        log_date = sample_value(
            ["2024-03-09", "2024-03-12", "2024-03-13"],
            "0000-00-00",
            "2024-02-30",
            "2024-3-9",
            "9999-12-31",
        )
        username = rng.choice(usernames)
        level = (
            rng.choice(["ERROR", sample_level()])
            if username == "guest"
            else sample_level()
        )
        return maybe_corrupt(
            login_line(
                username, action, level, rng.choice(["pc", "iOS", "ios"]), log_date
            )
        )

    def sample_host_ts() -> dt.datetime:
        start = at(
            rng.choice(
                [
                    "12 23:59:45",
                    "13 00:01:14",
                    "13 01:10:00",
                    "13 23:59:45",
                    "14 00:02:00",
                ]
            )
        )
        return start + dt.timedelta(
            seconds=rng.randrange(30), microseconds=sample_value([0], -1, 1)
        )

    def make_host_payload() -> str | None:
        metric_value = sample_value(
            ["90", "90.00", "93.5", "97.25", "+9.9e1", "85."],
            "NaN",
            "inf",
            "1e999",
            "9,5",
            "%user",
            "1d",
            ".5",
        )
        payload = rng.choice(
            [cpu_line, cpu_line, memory_line, memory_line, disk_line, network_line]
        )(metric_value)
        return sample_value(
            [payload], None, "", payload.replace(" ", "\t"), f"{payload} extra"
        )

    def sample_price() -> Decimal | None:
        return sample_value(
            [Decimal("0.10"), Decimal("2.50"), Decimal("19.99")],
            None,
            Decimal(0),
            Decimal(-5),
        )

    return {
        "products": make_rows_with_duplicates(
            22,
            lambda: (
                sample_value(product_ids[6:], None),
                "name",
                rng.choice(["toys", "TOYS", None]),
                sample_price(),
            ),
        ),
        "order_headers": make_rows_with_duplicates(260, make_order_header),
        "order_lines": make_rows_with_duplicates(900, make_order_line),
        "logins": make_rows_with_duplicates(
            400,
            lambda: (
                sample_user(),
                sample_value([sample_level()], None, "INFO "),
                "login",
                sample_client(),
                sample_day(),
            ),
        ),
        "registrations": make_rows_with_duplicates(
            40, lambda: (sample_user(), sample_level(), sample_client(), sample_day())
        ),
        "order_messages": make_messages(700, sample_boundary_ts, make_order_payload),
        "login_messages": make_messages(900, sample_boundary_ts, make_login_payload)
        + [
            make_message(f"11 {hour:02}:15", login_line("probe", "refresh"))
            for hour in range(24)
        ],
        "registration_messages": make_messages(
            120,
            sample_boundary_ts,
            lambda: maybe_corrupt(signup_line(rng.choice(usernames), sample_level())),
        ),
        "host_messages": make_messages(
            900,
            sample_host_ts,
            make_host_payload,
            lambda: sample_value(["h1", "h1", "h2"], None, "H1", "", "h3", "h4"),
        ),
        "inbox_messages": [
            (
                *message,
                sample_value(["order", "login"], "host", "ORDER"),
                sample_host_ts(),
            )
            for message in make_messages(40, sample_boundary_ts, make_order_payload)
        ],
        "topic_partitions": [
            ("a", 0, "login"),
            ("a", 1, "login"),
            ("a", 2, "login"),
            ("b", 0, "login"),
            ("b", 1, "order"),
            ("c", 0, "registration"),
        ],
    }
