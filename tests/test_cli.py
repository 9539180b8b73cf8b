"""Tests for the CLI, which builds a report from a database and a drop folder and writes it back to the database."""

import pytest

from tellerhouse.catalog import all_queries
from tellerhouse.cli import main
from tests.support.frames import at, write_landed

LONG_AGO, FAR = at("2020-01-01"), at("2030-01-01")
# Source rows for one synthetic client.
BANK = {
    "bank_clients": (
        "C",
        "Lee",
        "Ann",
        "B",
        None,
        "0000 000001",
        FAR,
        "+0 1",
        LONG_AGO,
        None,
    ),
    "bank_accounts": ("A", FAR, "C", LONG_AGO, None),
    "bank_cards": ("0000 0001", "A", LONG_AGO, None),
}


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_invalid_arguments_exit_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="takes no --now"):
        main(["query", "feed_quality", "--data", str(tmp_path), "--now", "2024-01-01"])
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["compact", "--warehouse", str(tmp_path)])
    sources = write_landed(tmp_path)
    with pytest.raises(SystemExit, match="no drop folder"):
        main(
            [
                "daily-run",
                "--warehouse",
                f"{tmp_path}/dwh",
                "--drop-folder",
                f"{tmp_path}/typo",
                "--sources",
                sources,
            ]
        )
