"""Tests for raw input readers and crash-safe table storage."""

import itertools
import math
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from openbell.jobs.text_store import TextStore
from openbell.operators.dedup import first_per_key
from openbell.plans import text_files, tone
from openbell.sources import literals, scratch, store
from openbell.sources.literals import literal_table
from openbell.sources.raw import MissingInputError, RawTables
from openbell.sources.store import UpsertTable, SnapshotTable
from tests.support import index_by_key, raw, to_records, table


def inject_failure(df, column):
    return df.withColumn(
        column, F.coalesce(F.raise_error(F.lit("stopped on purpose")), column)
    )


def test_csv_round_trips_all_values_except_empty_strings(spark, tmp_path):
    schema = {"text": "string", "no": "int", "number": "double", "day": "date"}
    texts = [
        'a, "b"',
        "Crédit 📈",
        " padded\t",
        "two\nlines",
        "c\r\nd\re",
        "back\\",
        '\\"',
        "#x",
        "NULL",
        " ",
        None,
    ]
    texts += [
        "".join(chars)
        for n in (1, 2, 3, 4)
        for chars in itertools.product('",\\\n\r\0 a', repeat=n)
    ]
    numbers = [0.1 + 0.2, -1e-300, 1.7e308, math.inf, None]
    rows = [(text, i, numbers[i % 5], date(2021, 3, 5)) for i, text in enumerate(texts)]
    df = literal_table(spark, rows, schema)
    snapshot_table = SnapshotTable(spark, str(tmp_path), schema, "csv")
    assert to_records(snapshot_table.replace(df).orderBy("no")) == to_records(df)
    assert (
        snapshot_table.replace(df.withColumn("text", F.lit("")))
        .dropna(subset=["text"])
        .count()
        == 0
    )
    assert snapshot_table.replace(df.limit(0)).count() == 0


def test_snapshot_table_supports_self_overwrite_and_survives_failed_write(
    spark, tmp_path
):
    snapshot_table = SnapshotTable(spark, str(tmp_path), {"id": "bigint"})
    with pytest.raises(FileNotFoundError):
        snapshot_table.read()
    snapshot_table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped on purpose"):
        snapshot_table.replace(inject_failure(snapshot_table.read(), "id"))
    assert snapshot_table.read().count() == 3
    snapshot_table.replace(snapshot_table.read().where("id > 0"))
    assert sorted(snapshot_table.read().collect()) == [(1,), (2,)]
    assert len(snapshot_table.superseded_folders()) == 2


def test_snapshot_table_is_built_when_missing_or_stale(spark, tmp_path):
    source, derived = (
        SnapshotTable(spark, str(tmp_path / name), {"id": "bigint"})
        for name in ("source", "derived")
    )

    def count_rows(n_rows_if_built: int) -> int:
        build = partial(derived.replace, spark.range(n_rows_if_built), source.stamps())
        return derived.read_or_build(build, source.stamps).count()

    source.replace(spark.range(1))
    assert [count_rows(1), count_rows(2)] == [1, 1]
    source.replace(spark.range(1))
    assert [count_rows(3), count_rows(4)] == [3, 3]
    derived.replace(spark.range(5))
    assert (count_rows(6), derived.made_from()) == (5, source.stamps())


def test_upsert_appends_to_month_partitions_and_compacts_at_delta_limit(
    spark, tmp_path, monkeypatch
):
    def open_table():
        deduplicate = partial(first_per_key, key=["day"], order=[F.desc("value")])
        return UpsertTable(
            spark, str(tmp_path), {"day": "date", "value": "int"}, "day", deduplicate
        )

    def upsert(*rows):
        upsert_table.upsert(literal_table(spark, rows, upsert_table.schema))

    monkeypatch.setattr(store, "MAX_DELTAS", 2)
    upsert_table = open_table()
    january = date(2021, 1, 5)
    february = date(2021, 2, 5)
    upsert((january, 1), (february, 5), (None, 1))
    january_files = upsert_table.read(["2021-01-01"]).inputFiles()
    with monkeypatch.context() as patch:
        patch.setattr(
            upsert_table, "_versions", lambda: pytest.fail("listed all versions")
        )
        upsert((february, 2), (None, 7))
        assert index_by_key(upsert_table.read(), "day", "value") == {
            january: 1,
            february: 5,
            None: 7,
        }
    assert upsert_table.superseded_folders() == []
    upsert()
    assert index_by_key(open_table().read(), "day", "value") == {
        january: 1,
        february: 5,
        None: 7,
    }
    assert (
        january_files
        and upsert_table.read(["2021-01-01"]).inputFiles() == january_files
    )
    active_paths = " ".join(upsert_table.read().inputFiles())
    assert [folder in active_paths for folder in upsert_table.superseded_folders()] == [
        False
    ] * 3


def test_text_store_returns_latest_version_of_each_file(spark, tmp_path):
    store = TextStore(spark, str(tmp_path))
    original_df = raw(
        spark,
        "prospectus_files",
        [{"file_name": name, "body": "original"} for name in "ab"],
    )
    store.add(
        table(spark, "file_name string; body string", [("b", "first"), ("c", "first")])
    )
    store.add(table(spark, "file_name string; body string", []))
    store.add(table(spark, "file_name string; body string", [("c", "")]))
    assert index_by_key(store.on_top_of(original_df), "file_name", "body") == {
        "a": "original",
        "b": "first",
        "c": "",
    }


def test_reads_directory_of_text_files(spark, tmp_path):
    text_dir = tmp_path / "prospectus_files"
    text_dir.mkdir()
    # The invalid UTF-8 byte is synthetic.
    (text_dir / "A_B 1+%20_2021-03-05.txt").write_bytes("é\n📈".encode() + b"\xff")
    (text_dir / "A_B 1+%20_2021-03-05_mda.txt").touch()
    (text_dir / "X_2021-02-30.txt").write_text("no such day")
    files_df = RawTables(spark, str(tmp_path))["prospectus_files"]
    assert (
        index_by_key(files_df, "file_name", "body")["A_B 1+%20_2021-03-05.txt"]
        == "é\n📈\N{REPLACEMENT CHARACTER}"
    )
    inventory_df = text_files.build_file_inventory(files_df, raw(spark, "listings", []))
    assert inventory_df.collect() == [
        ("A_B 1+%20", date(2021, 3, 5), 4, None, 0, False)
    ]


def test_quoted_newline_does_not_split_csv_record(spark, tmp_path):
    (tmp_path / "listings.csv").write_text(
        'ticker,company_name,offer_price\nAA,"Alder\nHoldings",10\nBB,Birch,4\n'
    )
    actual = index_by_key(
        RawTables(spark, str(tmp_path))["listings"],
        "ticker",
        "company_name",
        "offer_price",
    )
    assert actual == {"AA": ("Alder\nHoldings", 10), "BB": ("Birch", 4)}


def test_reads_manually_maintained_csv_files(spark, tmp_path):
    (tmp_path / "underwriter_ranks.csv").write_text(
        'rank,Underwriter\n9.0,"Alder, Birch & Co."\nhigh,Cedar\n'
    )
    (tmp_path / "listings.csv").write_text(
        "ticker,ipo_date,exchange,offer_price\nAA,2021-03-05,X,10\nBB,TBD,,\n"
    )
    tables = RawTables(spark, str(tmp_path))
    assert tables["underwriter_ranks"].collect() == [
        ("Alder, Birch & Co.", 9),
        ("Cedar", None),
    ]
    actual = index_by_key(
        tables["listings"],
        "listing_id",
        "ticker",
        "ipo_date",
        "exchange_name",
        "offer_price",
        "sector",
    )
    assert actual == {
        1: ("AA", date(2021, 3, 5), "X", 10.0, None),
        2: ("BB", None, None, None, None),
    }
    with pytest.raises(MissingInputError, match="price_bars"):
        tables["price_bars"]


@pytest.mark.parametrize(
    "text",
    [
        "Word,Negative,Modal\nloss,2009,0\nMUST,0,1\nMAY,0,3\nLIKELY,0,2\n",
        "word,Negative,StrongModal,WeakModal\nLOSS,-2020,0,0\nMUST,,1,0\nMAY,0,0,1\n,1,1,1\n",
    ],
)
def test_supports_both_tone_dictionary_schemas(spark, tmp_path, text):
    (tmp_path / "tone_dictionary.csv").write_text(text)
    lexicon_df = tone.build_lexicon(RawTables(spark, str(tmp_path))["tone_dictionary"])
    assert sorted(lexicon_df.collect()) == [
        ("lm_modal_strong", "MUST"),
        ("lm_modal_weak", "MAY"),
        ("lm_negative", "LOSS"),
    ]


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path for path in scratch.stage(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_scratch_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_dir(fake_spark)


def test_checkpoint_is_idempotent(spark):
    checkpointed_df = scratch.checkpoint(spark.range(3))
    assert scratch.checkpoint(checkpointed_df) is checkpointed_df
    assert scratch.checkpoint(checkpointed_df.where("id > 0")).count() == 2


def test_collect_small_table_raises_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(literals, "MAX_LIST_ROWS", 3)
    assert len(literals.collect_small_table(spark.range(3), "words")) == 3
    with pytest.raises(ValueError, match="over 3 words"):
        literals.collect_small_table(spark.range(4), "words")
