"""Tests for reading gzipped dumps and writing CSV exports. The malformed lines are synthetic."""

import csv
import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from reelmart.session import create_local_df
from reelmart.sources.datasets import RATINGS
from reelmart.sources.folders import Folder
from reelmart.sources.landing import LandedFiles
from reelmart.sources.text_files import export_csv
from tests.support import DAY_1, assert_same_rows, collect_rows

LINES = {
    "tt1\t7.0\t10": ("tt1", "7.0", "10"),
    '"tt2\t7.0\t10': ('"tt2', "7.0", "10"),
    ' tt3 \t\\N\t"x"': (" tt3 ", "\\N", '"x"'),
    "tt4\t\tNA\tsurplus": ("tt4", None, "NA"),
    "tt5\\": ("tt5\\", None, None),
    "#tt6\t😀\tNULL": ("#tt6", "😀", "NULL"),
    "\t\t\tx": (None, None, None),
    RATINGS.header: RATINGS.columns,
    "tt7\t" + "x" * 100_000: ("tt7", "x" * 100_000, None),
    "tt8\t1\t2" + "\tsurplus" * 25_000: ("tt8", "1", "2"),
    "tt9\tlone\rreturn\t\r": ("tt9", "lone\rreturn", "\r"),
    "\x0c": ("\x0c", None, None),
}
TITLES = ["plain", 'a "b", c', '"open', "back\\", '\\"', " padded ", "😀", "#x"]
TITLES += ["null", "a\rb", None]


@pytest.fixture
def exports(spark, tmp_path):
    return Folder(spark, str(tmp_path))


def lines_of(export) -> list[list[str]]:
    (csv_path,) = Path(export.path).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def read_dump(spark, landing_dir: Path, *parts: str):
    """Write a ratings dump with one gzip file per part and read it back as a DataFrame."""
    dump_path = landing_dir / RATINGS.file_name
    for i, text in enumerate(parts):
        part_path = dump_path if len(parts) == 1 else dump_path / f"{i}.gz"
        part_path.parent.mkdir(exist_ok=True)
        part_path.write_bytes(gzip.compress(text.encode()))
    landing = LandedFiles.scan(spark, str(landing_dir), DAY_1)
    return landing.rows(RATINGS, landing.deliveries).select(*RATINGS.columns)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_dump_lines_are_split_only_on_tabs(spark, tmp_path, line_end):
    text = line_end.join([RATINGS.header, *LINES, "", " \t ", *LINES])
    assert_same_rows(
        collect_rows(read_dump(spark, tmp_path, text)), [*LINES.values()] * 2
    )


@pytest.mark.parametrize("first_line", ["", " ", "tt1\t7\t9"])
def test_only_first_line_of_each_part_file_is_skipped(spark, tmp_path, first_line):
    parts = [f"{first_line}\ntt1\t7\t9\n", "", first_line, f"{first_line}\ntt2"]
    assert collect_rows(read_dump(spark, tmp_path, *parts)) == [
        ("tt1", "7", "9"),
        ("tt2", None, None),
    ]


def test_part_files_with_different_line_endings_are_rejected(spark, tmp_path):
    with pytest.raises(PySparkException, match="differ in their first lines"):
        read_dump(spark, tmp_path, "header\ntt1\n", "header\r\ntt2\r\n").collect()


def test_large_gzip_file_is_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reelmart.sources.landing.ZIPPED_BYTES_PER_TASK", 1000)
    ids = [f"tt{i}" for i in range(3000)]
    df = read_dump(spark, tmp_path, "\n".join(["", *ids]))
    assert df.selectExpr("spark_partition_id()").distinct().count() > 3
    assert collect_rows(df, "tconst") == sorted((title_id,) for title_id in ids)


@pytest.mark.parametrize(
    "titles", [TITLES, [*TITLES, "two\nlines"]], ids=["flat", "broken"]
)
def test_export_round_trips_through_spark_and_python_csv_reader(spark, exports, titles):
    rows = [(i, title, 0.1 + 0.2, ["A", "B"]) for i, title in enumerate(titles)]
    df = create_local_df(
        spark, rows, "id int, title string, score double, genres array<string>"
    )
    export = export_csv(df, exports, "movies")
    assert sorted(export.read(spark).collect()) == [(*row[:3], "A,B") for row in rows]
    header, *records = lines_of(export)
    assert header == df.columns and export.rows == len(rows)
    assert sorted(record[1] for record in records) == sorted(
        title or "" for title in titles
    )


def test_empty_export_overwrites_previous_export_with_header_only(spark, exports):
    export_csv(spark.range(5), exports, "ids")
    assert lines_of(export_csv(spark.range(5).where("id < 0"), exports, "ids")) == [
        ["id"]
    ]


def test_export_supports_multiple_part_files(spark, exports):
    export = export_csv(
        spark.range(100, numPartitions=4), exports, "ids", single_file=False
    )
    assert (
        len(list(Path(export.path).glob("*.csv"))) == 4
        and export.read(spark).count() == 100
    )


def test_export_does_not_overwrite_unmanaged_files(spark, exports, tmp_path):
    (tmp_path / "ids.csv").write_text("someone's own file")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(5), exports, "ids")
    assert (tmp_path / "ids.csv").read_text() == "someone's own file"
