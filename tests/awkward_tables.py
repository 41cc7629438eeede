"""Generate small back-office tables with as many edge cases as their key constraints allow. All data is synthetic.

Values are sampled from small pools, so ties and collisions are common. Timestamps fall on and immediately around
the jobs' default time boundaries. Every pool is skewed: its first value is drawn about a third of the time.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from tapledger.functions.payments import CLEARING_STAGES, WINDOW_STAGES
from tests.support import at

TIME_BOUNDARIES = [
    *(
        "01-22",
        "01-25",
        "02-01",
        "02-24",
        "02-28 18:00",
        "02-28 23:59:59",
        "03-01",
        "03-02 23:59:59",
        "03-03",
    ),
    *(
        "03-05",
        "03-08",
        "03-09 02:30",
        "03-10",
        "03-10 12:00",
        "03-11",
        "03-11 12:00",
        "03-11 14:30",
    ),
    *(
        "03-11 23:59:59",
        "03-12 10:00",
        "03-12 10:10",
        "03-12 11:50",
        "03-12 12:00",
        "03-12 14:20",
    ),
]
BOUNDARY_OFFSETS = [timedelta(0), timedelta(microseconds=1), timedelta(microseconds=-1)]
TIMES = [at("03-12 10:00")] + [
    at(bound) + offset for bound in TIME_BOUNDARIES for offset in BOUNDARY_OFFSETS
]
DAYS = [
    at(day).date()
    for day in (
        "03-11",
        "03-10",
        "03-12",
        "02-28",
        "02-26",
        "02-25",
        "02-01",
        "01-31",
        "01-22",
    )
]

CODES = [
    "VELDRO",
    "OSKDRO",
    "QARDRO",
    "DAXYLT",
    "VELDRO",
    "veldro",
    "Žlutá",
    "😀",
    "ﬁ",
    None,
]
OPERATOR_IDS = [301, 302, 303, 304, 305, 306, 307, 308, 309, 310]
TERMINALS = ["OSKDRO-0001", "VELDRO-0001", "OSKDRO-0007", "oskdro-0007", "😀", "ﬁ", ""]
BRANDS = ["AURIX", "BOREA", "aurix"]
TOKENS = [f"{number:02x}" * 33 for number in range(160, 190)] + ["", "abc"]
MESSAGES = [
    "",
    "No funds",
    ' a,"b" ',
    "two\nlines\r\n",
    "back\\slash",
    "😀" * 100 + "a",
    "😀" * 100 + "b",
    "ﬁ",
]
PADDING = ["", " ", "\t", "\r", "\u00a0", "\u2003 "]
LINES_WITHOUT_TIMESTAMP = [
    "\tat gate.Link.send",
    "",
    " 2025-03-11 09:00:00 x ERROR auth=a1",
    "2025-03-11T09:00:00 ERROR x",
]
INVALID_TIMESTAMPS = [
    "2025-02-30 09:00:00",
    "2025-03-11 24:00:00",
    "2025-03-11 09:00:60",
    "2025-03-11 9:00:00 ",
]


class RandomSampler:
    """Seeded random sampler for test values."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def sure(self, pool: Sequence):
        return pool[0] if self.random.random() < 0.3 else self.random.choice(pool)

    def __call__(self, pool: Sequence, nulls: float = 0.06):
        return None if self.random.random() < nulls else self.sure(pool)

    def cased(self, pool: Sequence[str]) -> str | None:
        text = self(pool)
        return text and self.random.choice([text, text, text.lower(), text.upper()])

    def entries(self, max_entries: int, **pools: Sequence) -> list[dict] | None:
        entries = [
            {name: self(pool) for name, pool in pools.items()}
            for _ in range(self.sure(range(max_entries, -1, -1)))
        ]
        return self([entries])

    def oper_id(self) -> int | None:
        return self([*OPERATOR_IDS[:5], 999])

    def owned(self) -> dict:
        return {
            "oper_id": self.oper_id(),
            "token": self.cased(TOKENS),
            "kafka_send_status": self([1, 1, 0, 2]),
        }


def _generate_operators(draw: RandomSampler) -> list[dict]:
    limits = dict.fromkeys(
        ["open_amount", "max_amount", "max_days", "limit1", "limit2", "debt_days"],
        [1, 30, 150],
    )
    return [
        {
            "oper_id": oper_id,
            "code": code,
            "name": draw.cased(
                ["Oskdro City Lines", "Oskdro City Lines ", "Óskdro city lines"]
            ),
            "type": draw([4, 5]),
            "entity_type": (
                "Operator" if oper_id == 301 else draw.cased(["operator", "group"])
            ),
            "kafka_send_status": 1 if oper_id == 301 else draw([1, 0]),
            "properties": draw.entries(
                5, property_key=["a", "A", "b"], value=["1", "1 ", "😀", "ﬁ"]
            ),
            "brand_params": draw.entries(4, brand=BRANDS, engine=["x", "y"], **limits),
            "aid_bins": draw.entries(
                6, aid_bin=["99", "991", "9912", "99_", "9%"], brand=BRANDS
            ),
            "terminals": draw.entries(9, id=TERMINALS[1:], last_call_dttm=TIMES),
        }
        for oper_id, code in zip(OPERATOR_IDS, CODES)
    ]


def _generate_sections(draw: RandomSampler) -> list[dict]:
    return [
        {
            "section": f"S{index}",
            "operid": draw([*OPERATOR_IDS, 999], nulls=0.3),
            "opertype": draw([4, 5, 9]),
            "clearing_enabled": draw(["True", "True", "true", "False"]),
            "from_hour": draw([6, 11, 11, 12, 22]),
            "to_hour": draw([22, 13, 13, 12, 6]),
            "tap_enabled": draw(["True", "True", "TRUE"]),
            "tap_age_minutes": draw([10, 120, 0, -5]),
            "mintaps": draw([0, 5, 20]),
            "escalate_payment_tosend": draw([True, False]),
            "escalate_clearing_tosend": draw([True, False]),
        }
        for index in range(40)
    ]


def _generate_runs(draw: RandomSampler) -> list[dict]:
    def make_run(oper_id: int, run_type: str, day: date) -> dict:
        return {
            "cld_id": f"{oper_id:04d}-{run_type}-{day:%Y%m%d}",
            "oper_id": draw([oper_id]),
            "business_date": draw([day]),
            "clearing_stage": draw.cased(
                ["Closed", "ToSend", "Voided", *CLEARING_STAGES]
            ),
            "sequence": draw(
                [1, 2], nulls=0.8 if run_type.lower() == "payment" else 0.1
            ),
        }

    run_types = ("0001", "FINAL", "PAYMENT", "Payment")
    scheduled_runs = [
        make_run(oper_id, run_type, day)
        for day in DAYS
        for oper_id in [*OPERATOR_IDS, 999]
        for run_type in run_types
    ]
    return [row for row in scheduled_runs if draw.random.random() < 0.6]


def _generate_log_line(draw: RandomSampler) -> str:
    if draw.random.random() < 0.4:
        return draw.sure(LINES_WITHOUT_TIMESTAMP)
    times = [
        "03-11 08:00:00",
        "03-11 07:59:59",
        "03-11 14:30:00",
        "03-11 14:30:01",
        "03-09 02:30:00",
        "03-12 11:00:00",
    ]
    timestamp = draw.sure(
        [f"2025-{time}" for time in times * 2] + INVALID_TIMESTAMPS
    ) + draw.sure(["", ".999"])
    auth_ref = f"auth=a{draw.sure(range(700))}"
    message = draw.sure(
        [
            auth_ref,
            f"{auth_ref} auth=a2",
            "auth=",
            f"{auth_ref}\tlater",
            "5 idle",
            "oauth=a3",
        ]
    )
    level = draw.sure(
        [
            " ERROR [auth-1] ",
            " WARN [tap-2] ",
            " INFO x ERROR ",
            " error ",
            "  ERROR ",
            "",
        ]
    )
    return timestamp + level + message


def _generate_file_lines(draw: RandomSampler, tap_ids: list[str]) -> list[dict]:
    rows = []
    for index, (day, length) in enumerate(
        [("03-11", 200), ("03-11", 10), ("03-10", 40)]
    ):
        file = f"worker-2025-{day}.{index}.log.gz"
        rows += [
            {
                "file": file,
                "line_no": n,
                "folder": "log",
                "line": _generate_log_line(draw),
            }
            for n in range(1, length)
        ]
    lookup_keys = {"tap_lookup": tap_ids, "terminal_lookup": TERMINALS}
    for folder in (
        "deny_add",
        "deny_remove",
        "close_windows",
        "reset_auth",
        "card_lookup",
        *lookup_keys,
    ):
        for oper_id, length in [(301, 60), (302, 8), (999, 4), (None, 4)]:
            for line_no in range(1, length):
                pool = lookup_keys.get(folder, [*TOKENS, "f" * 66])
                line = (
                    draw.sure(PADDING) + (draw.cased(pool) or "") + draw.sure(PADDING)
                )
                file = f"{folder}-{oper_id}.txt"
                rows.append(
                    {
                        "file": file,
                        "line_no": line_no,
                        "folder": folder,
                        "oper_id": oper_id,
                        "line": line,
                    }
                )
    return rows


def _generate_taps(draw: RandomSampler) -> list[dict]:
    def draw_account_ref(token: str | None) -> str | None:
        """Sample an account reference. Adjacent tokens occasionally share one, creating transitive links."""
        token_index = TOKENS.index(token.lower()) if token else 0
        return draw(["", f"P{token_index}", f"P{token_index + 1}"], nulls=0.4)

    return [
        {
            **common_fields,
            "tapid": f"t{index}",
            "term_id": draw(TERMINALS),
            "term_dttm": draw([*TIMES, *[datetime(2000, 1, 1)] * 5]),
            "server_dttm": draw(TIMES),
            "par": draw_account_ref(common_fields["token"]),
            "masked_pan": draw(["991200XX", "992"]),
        }
        for index, common_fields in enumerate(draw.owned() for _ in range(300))
    ]


def _generate_windows(draw: RandomSampler, taps: list[dict]) -> list[dict]:
    def make_window(pwid: int, tap: dict) -> dict:
        return {
            **draw.owned(),
            **draw.sure([{"oper_id": tap["oper_id"], "token": tap["token"]}, {}]),
            "pwid": pwid,
            "token_id": draw(range(70)),
            "vs": draw([f"00{number:x}" for number in range(200)] + ["00A"]),
            "stage": draw.cased(["Debt", "Closed", "Closed", "Voided", *WINDOW_STAGES]),
            "brand_proc": draw(BRANDS),
            "currency": draw(["EUR", "eur"]),
            "amount_to_settle": draw([150, 0, 49, 50, 250, -5, 10**15 + 50]),
            "amount_settled": draw([0, 150, 49]),
            "open_dttm": draw(TIMES),
            "open_tap": draw([tap["tapid"], tap["tapid"], "gone"]),
            "last_tap": draw([tap["tapid"], draw.sure(taps)["tapid"]]),
        }

    return [make_window(pwid, draw.sure(taps)) for pwid in range(250)]


def _generate_authorisations(draw: RandomSampler, windows: list[dict]) -> list[dict]:
    def make_authorisation(index: int, window: dict) -> dict:
        return {
            **draw.owned(),
            "uuid": f"a{index}",
            "pay_window_id": draw([window["pwid"]] * 9 + [9999]),
            "vs": draw([window["vs"]], nulls=0.5),
            "term_id": draw(TERMINALS),
            "operation": draw.cased(
                ["SALE", "DEBT_RECOVERY", "REFUND", "PREAUTH", "CARD_VERIFY"]
            ),
            "resp_code": draw([0, 51, 91]),
            "resp_type": draw.cased(["TEMP_FAIL", "OK", "DECLINED"]),
            "resp_message": draw(MESSAGES),
            "resp_core": draw(["a", "A", ""], nulls=0.5),
            "brand": draw(BRANDS),
            "rrn": draw(["007", "1e3"]),
            "amount": draw([150, 49, 0]),
            "timestmp": draw(TIMES),
        }

    return [make_authorisation(index, draw.sure(windows)) for index in range(600)]


def _generate_range_lines(draw: RandomSampler) -> list[dict]:
    """Generate synthetic nested, overlapping, adjacent and tied ranges, mixed with deliberately malformed lines."""
    bounds = [
        "000",
        "999",
        "991",
        "9912",
        "99120",
        "99125",
        "9913",
        "991249999999",
        "991250000001",
        "992",
        "0001",
    ]
    bounds += [str(draw.random.randrange(991_000, 993_000)) for _ in range(40)]

    def make_line() -> str:
        low, high = sorted(draw.random.choices(bounds, k=2))
        text = (
            f"{low},{high},{draw.random.choice(['aurix', 'AURIX', 'BOREA', 'Cynth'])}"
        )
        return draw.random.choice(
            [text] * 6
            + [f" {text}\r", f"{text},", f"\u00a0{text}", f"{high},{low},A", ""]
        )

    return [
        {
            "file": f"aurix-2025-03-{day}.1.csv",
            "line_no": line_no,
            "delivery_date": date(2025, 3, day),
            "line": make_line(),
        }
        for day in (10, 11, 12)
        for line_no in range(1, 60)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all thirteen tables, each with its rows in random order."""
    draw = RandomSampler(seed)
    taps = _generate_taps(draw)
    runs = _generate_runs(draw)
    windows = _generate_windows(draw, taps)
    tap_ids = [tap["tapid"] for tap in taps] + [f"q{index}" for index in range(100)]
    tables = {
        "operators": _generate_operators(draw),
        "monitor_config": _generate_sections(draw),
        "clearing_day": runs,
        "tap": taps + [draw.sure(taps) for _ in range(150)],
        "pay_window": windows,
        "auth_tx": _generate_authorisations(draw, windows),
        "card_token": [
            {
                **draw.owned(),
                "id": index,
                "masked_pan": draw(["991200XX", "991", "99_1", "9%", "12", ""]),
                "par_reader": draw(["", "P3", "p3", "P20"], nulls=0.8),
                "last_ok_auth": draw(TIMES, nulls=0.2),
            }
            for index in range(60)
        ],
        "tap_temp": [
            {
                "tapid": draw(tap_ids),
                "oper_id": draw.oper_id(),
                "server_dttm": draw(TIMES),
            }
            for _ in range(200)
        ],
        "ticket_result": [
            {
                "tap_id": draw.sure(tap_ids),
                "clearing_id": draw([f"i{n}" for n in range(330)]),
                "kafka_send_status": draw([1, 0]),
            }
            for _ in range(400)
        ],
        "clearing_item": [
            {
                "cldi_id": f"i{index}",
                "clearing_day_id": draw(
                    [run["cld_id"] for run in runs] + ["gone"] * 20
                ),
                "business_date": draw(DAYS),
                "paywindow_id": draw(range(270)),
                "token": draw.cased(TOKENS),
                "vs": draw(["001", "002"], nulls=0.6),
                "clearing_stage": draw.cased(["Closed", "Open"]),
            }
            for index in range(300)
        ],
        "stoplist_inc": [
            {
                "oper_id": draw.oper_id(),
                "token": draw.cased(TOKENS),
                "dttm": draw(TIMES),
                "type": draw([1, 2, 2, 3]),
            }
            for _ in range(400)
        ],
        "file_lines": _generate_file_lines(draw, tap_ids),
        "range_lines": _generate_range_lines(RandomSampler(seed)),
    }
    return {name: draw.random.sample(rows, len(rows)) for name, rows in tables.items()}
