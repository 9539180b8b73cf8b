"""Generate a small bank dataset with a high density of edge cases.

All names, numbers and corrupt records are synthetic. Values are sampled from small pools so that
ties, duplicates, nulls, reappearing values and boundary timestamps occur frequently.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.support.frames import write_landed
from tests.support.workbooks import make_workbook

RUNS = [datetime(2024, 1, day, 15, 33) for day in (26, 28, 29, 31)] + [
    datetime(2024, 2, 1, 15, 33)
]

_CLIENTS = [f"C{i}" for i in range(40)] + ["Ж", "😀", "C" * 25]
_ACCOUNTS = [f"A{i}" for i in range(40)]
_CARDS = [f"0000 0000 0000 00{i:02}" for i in range(50)]
_TERMINALS = [f"T{i}" for i in range(8)]
_PASSPORTS = [f"00{i:02} 000000" for i in range(150)] + [
    "0001-000000",
    "0002000000",
    "none",
    "",
    None,
] * 3
_LAST_NAMES = ["Ёлкин", "ёлкин ", "Ёлкина", "Елкин", "Ёклин", "😀лкин", " ", "я", None]
_THIRTY_DAYS_ON = datetime(2024, 3, 1, 15, 33)
_IN_DAYLIGHT_SAVING_GAP = datetime(2024, 3, 10, 2, 30)
_EXPIRIES = [datetime(2030, 1, 1)] * 8 + [None, *RUNS[1:4], _THIRTY_DAYS_ON]
_EXPIRIES += [_IN_DAYLIGHT_SAVING_GAP.replace(microsecond=5)]
_BAD_DATES = [
    "2024-02-30 10:00:00",
    "2024-01-28T10:00:00",
    "2024-01-28 24:00:00",
    "2024-01-28 10:00:00\n",
]
_BAD_DATES += ["NaT", "", None]
_EDGE_CASE_AMOUNTS = ["0,005", "-0,005", "1046,50", "7", "1.5", "9999999999999999,99"]
_EDGE_CASE_AMOUNTS += ["9999999999999999,995", "1e3", " 1", None]


def write_edge_case_bank(output_dir, seed=1):
    rng = Random(seed)
    choice = rng.choice

    def generate_client_attributes():
        full_name = (
            choice(_LAST_NAMES),
            choice(["Ян", "ЯН ", ""]),
            choice(["Янович", None]),
        )
        phone = choice([f"+0 {i}" for i in range(150)] + [None] * 9)
        return (
            *full_name,
            choice([datetime(1900, 1, 1), datetime(1980, 5, 5), None]),
            choice(_PASSPORTS),
            choice(_EXPIRIES),
            phone,
        )

    transactions = _generate_transactions(rng)
    terminals = _generate_terminal_snapshots(rng)
    blacklist_entries = _generate_blacklist_entries(rng)
    skimming_transactions, fraud_labels = _generate_skimming_scenario()
    return write_landed(
        output_dir,
        transaction_feed=transactions + skimming_transactions,
        atm_feed=transactions,
        terminal_feed=terminals,
        blacklist_feed=blacklist_entries,
        drop_files=_generate_drop_files(transactions, terminals, blacklist_entries),
        bank_clients=_generate_extracts(
            rng, _CLIENTS, generate_client_attributes, RUNS
        ),
        bank_accounts=_generate_extracts(
            rng,
            _ACCOUNTS,
            lambda: (choice(_EXPIRIES), choice([*_CLIENTS, "gone", None])),
            RUNS,
        ),
        bank_cards=_generate_extracts(
            rng,
            [*_CARDS, "0000000000000001", " 12 3"],
            lambda: (choice([*_ACCOUNTS, ""]),),
            RUNS[:2] + RUNS[3:],
        ),
        legacy_account_hist=_generate_legacy_history(rng),
        review_labels=fraud_labels
        + [
            (str(rng.randrange(1500)), choice([0, 0, 0, 1, 2, None]), choice(RUNS[:2]))
            for _ in range(300)
        ],
        load_marks=[
            ("BANK", "CLIENT", RUNS[2]),
            ("BANK", "ACCOUNTS", RUNS[1]),
            ("BANK", "ACCOUNTS", RUNS[2] + timedelta(microseconds=1)),
            ("BANK", "CARDS", None),
            ("DWH", "REPORT", RUNS[2]),
            ("TEST", "CARDS", None),
        ],
    )


def _generate_extracts(rng, keys, generate_attributes, runs):
    rows, state_by_key = [], {}
    for run_ts in runs:
        offsets = [-200_000, -90_000, -86_400, -3600, -3599.5, -60, -1, 0] + [
            3 * 86_400
        ] * (run_ts == runs[-2])
        for key in [*keys, "", None]:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
                if key not in state_by_key or rng.random() < 0.4:
                    attributes = (
                        state_by_key[key][:-2]
                        if key in state_by_key and rng.random() < 0.3
                        else generate_attributes()
                    )
                    change_ts = run_ts + timedelta(
                        seconds=rng.choice(offsets), days=3 * (run_ts == runs[-1])
                    )
                    state_by_key[key] = (
                        *attributes,
                        *rng.choice(
                            [
                                (change_ts, None),
                                (None, None),
                                *[(RUNS[0], change_ts)] * 6,
                            ]
                        ),
                    )
                rows.append((key, *state_by_key[key], run_ts))
    return rows


def _generate_transactions(rng):
    choice, rows = rng.choice, []
    for burst in range(250):
        card = choice([*_CARDS, *_CARDS[:1] * 25, "0000\u00a00000", "  ", None])
        event_ts = choice([*RUNS * 6, datetime(2024, 1, 2), _IN_DAYLIGHT_SAVING_GAP])
        event_ts -= timedelta(hours=choice([0, 1, 9, 16, 24]))
        for step in range(6):
            event_ts += timedelta(
                seconds=choice(
                    [0, 0, 1, 400, 400, 400, 400, 400, 1800, 1801, 3599, 3600, 3601]
                )
            )
            for _ in range(choice([1] * 9 + [2])):
                fields = (
                    choice([str(burst * 6 + step)] * 60 + ["9" * 55, "", None]),
                    choice([str(event_ts)] * 150 + _BAD_DATES),
                    choice([f"{900 - 100 * step},50"] * 90 + _EDGE_CASE_AMOUNTS),
                    card,
                    choice(
                        [
                            "PURCHASE",
                            "WITHDRAWAL",
                            "DEPOSIT",
                            "TRANSFER",
                            "REFUND",
                            "refund",
                            'a;"b"',
                            None,
                        ]
                    ),
                    choice(
                        ["SUCCESS" if step > 2 else "REJECT"] * 30
                        + ["Reject", "REJECT" * 9, ""]
                    ),
                    choice([*_TERMINALS, "elsewhere", None]),
                )
                rows.append((*fields, choice(RUNS)))
    return rows


def _generate_skimming_scenario():
    """Return transactions and fraud labels for ten cards used at one terminal and defrauded a day later."""
    rows = [
        (
            f"{terminal} {card}",
            f"2024-01-{day} 10:00:00",
            "1",
            f"9{card}",
            "PURCHASE",
            "SUCCESS",
            terminal,
            RUNS[0],
        )
        for card in range(10)
        for day, terminal in ((24, "skimmer"), (25, "abroad"))
    ]
    return rows, [(f"abroad {card}", 1, RUNS[0]) for card in range(10)]


def _generate_terminal_snapshots(rng):
    choice = rng.choice
    rows = [
        (
            terminal,
            choice(["ATM", "ATM", "POS", ""]),
            choice(["Юг", "ЮГ ", "Север", "UNKNOWN", None]),
            choice(["д. 1", "д" * 120]),
            run_ts,
        )
        for run_ts in RUNS[1:2] + RUNS[3:]
        for terminal in [*_TERMINALS, None]
        for _ in range(choice([0, 1, 1, 2]))
    ]
    return [*rows, ("", "POS", "Юг", "a list without any valid row", RUNS[2])]


def _generate_blacklist_entries(rng):
    entry_dates = [
        "2024-01-01",
        "2024-01-26",
        "2024-01-29",
        "2024-06-01",
        "2024-02-30",
        "2024-1-2",
        None,
    ]
    passports = [*_PASSPORTS[:90], *_PASSPORTS[1:3] * 4, *["0" * 40, "", None] * 2]
    return [
        (rng.choice(entry_dates), rng.choice(passports), run_ts)
        for run_ts in RUNS[1:] * 40
    ]


def _generate_drop_files(transactions, terminals, blacklist_entries):
    def format_csv_line(fields):
        return ";".join(
            '"' + field.replace('"', '""') + '"' if ";" in field else field
            for field in fields
        )

    files = []
    for run_ts in RUNS[1:4]:
        lines = [
            format_csv_line([field or "" for field in row[:-1]])
            for row in transactions
            if row[-1] == run_ts
        ]
        files += [
            (
                "transactions_1.txt",
                run_ts,
                "\r\n".join(["\ufeffheader", *lines[::2], "", "too;short"]).encode(),
            ),
            (
                "transactions 2+ж%41.xlsx",
                run_ts,
                "\n".join(["", *lines[1::2], ""]).encode(),
            ),
            (
                "terminals.xlsx",
                run_ts,
                make_workbook(
                    "terminals", [row[:-1] for row in terminals if row[-1] == run_ts]
                ),
            ),
            (
                "passports.xlsx",
                run_ts,
                make_workbook(
                    "blacklist",
                    [row[:-1] for row in blacklist_entries if row[-1] == run_ts],
                ),
            ),
        ]
    transaction_csv = files[0][2]
    valid_workbook = files[-1][2]
    edge_case_files = {
        "transactions/../left:over.gz": transaction_csv,
        "transactions_empty": b"",
        "terminals_empty.xlsx": b"",
        "terminals_wrong_sheet.xlsx": valid_workbook,
        "passports_cut_off.xlsx": valid_workbook[:400],
        "Transactions.txt": transaction_csv,
        "_hidden": b"x",
    }
    return files + [
        (name, RUNS[3], content) for name, content in edge_case_files.items()
    ]


def _generate_legacy_history(rng):
    choice = rng.choice
    start_times = [datetime(2022, 1, day) for day in range(1, 6)] + [
        datetime(2022, 1, 2, 0, 0, 0, 500)
    ]
    end_times = [
        start - timedelta(seconds=offset)
        for start in start_times
        for offset in (0, 1, 2)
    ] + [datetime(9999, 12, 31)] * 9
    rows = [
        (
            choice([*_ACCOUNTS, *_ACCOUNTS[:1] * 20, "", None]),
            choice(start_times[:2]),
            choice(["C1", "", None]),
            choice(start_times),
            choice(end_times),
            choice("NNNY"),
        )
        for _ in range(200)
    ]
    return rows + rows[:15]
