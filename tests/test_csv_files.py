"""Reading raw CSV files by header name: BOM, quoted multi-line cells, missing columns."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

from lumireview.sources.csv_files import read_catalogue_csv, read_review_csvs
from lumireview.operators.cleaning import CATALOGUE_COLUMNS, REVIEW_STAGING_COLUMNS, clean_reviews
from lumireview.plans.cleaning import load_review_csv_files, read_review_csv_files
from lumireview.sources.csv_records import split_records


def write_csv(path: Path, header: list[str], rows: list[list[str]], bom: bool = False) -> None:
    with path.open("w", encoding="utf-8-sig" if bom else "utf-8", newline="") as fh:
        writer = csv.writer(fh)
        writer.writerow(header)
        writer.writerows(rows)


def test_review_files_with_different_headers(spark, scratch_dir):
    folder = Path(scratch_dir) / "reviews"
    folder.mkdir()
    # Made-up review files: one full header with a BOM, one reordered without two columns.
    full = ["", "Unnamed: 0", "rating", "is_recommended", "helpfulness", "review_text",
            "review_title", "skin_type", "product_id"]
    write_csv(
        folder / "reviews_a_masked.csv", full,
        [["0", "0", "5", "1", "0.5", 'Said "wow"\nthen left', "Nice", "dry", "P1"],
         ["1", "1", "4", "0", "", "plain", "", "Oily", "P2"]],
        bom=True,
    )
    write_csv(
        folder / "reviews_b_masked.csv", ["product_id", "review_text", "rating"],
        [["P3", "tab\there", "3"], ["P4", "x, y", "2"], ["P5", "", "1"]],
    )
    got = {
        (r.source_file, r.source_row_number): r
        for r in read_review_csvs(spark, str(folder)).collect()
    }
    assert set(got) == {
        ("reviews_a_masked.csv", 1), ("reviews_a_masked.csv", 2),
        ("reviews_b_masked.csv", 1), ("reviews_b_masked.csv", 2), ("reviews_b_masked.csv", 3),
    }
    first = got[("reviews_a_masked.csv", 1)]
    assert (first.loaded_index, first.unnamed_index, first.rating) == ("0", "0", "5")
    assert first.review_text == 'Said "wow"\nthen left'
    assert first.product_id == "P1"
    other = got[("reviews_b_masked.csv", 2)]
    assert (other.product_id, other.review_text, other.rating) == ("P4", "x, y", "2")
    assert other.helpfulness == '' and other.review_title == ''


def test_catalogue_file_by_name(spark, scratch_dir):
    path = Path(scratch_dir) / "product_info.csv"
    header = list(reversed(CATALOGUE_COLUMNS))
    # Made-up catalogue row with a quoted, comma-separated ingredient list.
    row = ["" for _ in header]
    row[header.index("product_id")] = "PD1"
    row[header.index("ingredients")] = "['Water, Glycerin']"
    write_csv(path, header, [row])
    got = read_catalogue_csv(spark, str(path)).collect()
    assert len(got) == 1
    assert got[0].product_id == "PD1" and got[0].ingredients == "['Water, Glycerin']"
    assert list(got[0].asDict()) == list(CATALOGUE_COLUMNS)


def test_stage_review_files_writes_one_line_per_record(spark, scratch_dir):
    from lumireview.plans.cleaning import stage_review_files

    folder = Path(scratch_dir) / "reviews"
    folder.mkdir()
    # Made-up review file whose cells hold a tab, a line break and padding.
    write_csv(folder / "reviews_c_masked.csv", ["rating", "review_text", "product_id"],
              [["5", "line one\nline\ttwo ", " P1 "], ["", "", ""]])
    written = stage_review_files(spark, str(folder), f"{scratch_dir}/staging")
    assert written == 2
    lines = sorted(r.value for r in spark.read.text(f"{scratch_dir}/staging").collect())
    assert all(len(line.split("\t")) == 21 for line in lines)
    assert any("line one line two" in line and "\tP1\t" in line for line in lines)


def test_splitter_follows_quotes():
    text = '\ufeffa,"b\r\nb",c\r\n\r\n"x ""y"", z",\\,"\\"\n"",\n""\nlast,"open'
    assert list(split_records(text)) == [
        ["a", "b\r\nb", "c"], ['x "y", z', "\\", "\\"], ["", ""], [""], ["last", '"open'],
    ]
    assert list(split_records("")) == []


def test_splitter_equals_the_csv_module():
    pick = random.Random(4)
    for end in ("\n", "\r\n"):
        rows = [
            ["".join(pick.choices(["a", ",", '"', "\n", "\r\n", " ", "é", "\\"], k=pick.randint(0, 6))) for _ in range(4)]
            for _ in range(500)
        ]
        text = "".join(",".join('"' + c.replace('"', '""') + '"' for c in row) + end for row in rows)
        assert list(split_records(text)) == rows


def test_odd_names_and_short_records(spark, scratch_dir):
    # Made-up files: a name with a space, plus and percent sign, in two folders.
    for folder in ("x", "y"):
        path = Path(scratch_dir) / "odd" / folder / "reviews 1+(2)%20_masked.csv"
        path.parent.mkdir(parents=True)
        path.write_bytes(b'\xef\xbb\xbfproduct_id,other,review_text\r\nP1,,"a\r\nb"\r\n\r\nP2\r\n')
    got = read_review_csvs(spark, f"{scratch_dir}/odd/*").collect()
    assert {r.source_file for r in got} == {"reviews 1+(2)%20_masked.csv"}
    assert sorted((r.source_row_number, r.product_id, r.review_text) for r in got) == [
        (1, "P1", "a\r\nb"), (1, "P1", "a\r\nb"), (2, "P2", ""), (2, "P2", ""),
    ]


def test_files_of_a_table_reach_the_clean_table(spark, sf001, scratch_dir):
    table = spark.read.parquet(f"{sf001}/review_csv_files.parquet")
    expected = []
    for file in table.collect():
        rows = csv.reader(io.StringIO(file.content.removeprefix("\ufeff"), newline=""))
        header, *records = [row for row in rows if row]
        for number, cells in enumerate(records, 1):
            found = dict(zip(header, cells))
            names = {"loaded_index": "", "unnamed_index": "Unnamed: 0"}
            expected.append((file.file_name, number, *(found.get(names.get(c, c), "") for c in REVIEW_STAGING_COLUMNS[2:])))
    records = read_review_csv_files(spark, sf001)
    assert records.columns == list(REVIEW_STAGING_COLUMNS)
    assert sorted(map(tuple, records.collect())) == sorted(expected)

    cleaned = load_review_csv_files(spark, sf001, scratch_dir)
    direct = clean_reviews(records)
    assert cleaned.count() == direct.count() > 0
    assert cleaned.exceptAll(direct).count() == 0
