"""Loading CSV files with quotes that never close, against a plain reading line by line."""

from __future__ import annotations

from starmart import schema as S
from starmart.sources.csv_files import read_csv_records
from starmart.sources.damaged_csv import _marked_lines, read_damaged_csv_records
from starmart.sources.export_records import parse_export_records, well_formed

HEADER = ",".join(S.STAGING_COLUMNS)


def sale(number, name="Ann"):
    """A made-up record of 50 fields."""
    return f"{number},{name}" + "," * 48


def write(folder, **files):
    for name, records in files.items():
        (folder / f"{name}.csv").write_text("\n".join([HEADER, *records]) + "\n")


def loaded(records):
    return sorted((r.file_name, r.id, r.customer_first_name) for r in parse_export_records(records).where("reason IS NULL").collect())


def test_open_quotes_cost_only_their_own_record(spark, tmp_path):
    # Made-up records; some hold line breaks, and those named Bob were damaged on purpose.
    two_lines = '"An\n""n"",\n\nna"'
    write(tmp_path, a=[sale(1), '"' + sale(2, "Bob"), sale(3, two_lines), sale(4), '"' + sale(5, f"Bob{two_lines}"), sale(6, two_lines), sale(7, two_lines)],
          b=[sale(1, two_lines), sale(2), sale(3, '"Bob')], c=['"' + sale(1, "Bob"), "", "x,y", sale(2)])
    text = two_lines[1:-1].replace('""', '"')
    expected = [("a.csv", 1, "Ann"), ("a.csv", 3, text), ("a.csv", 4, "Ann"), ("a.csv", 6, text), ("a.csv", 7, text),
                ("b.csv", 1, text), ("b.csv", 2, "Ann"), ("c.csv", 2, "Ann")]
    records = read_damaged_csv_records(spark, str(tmp_path))
    assert loaded(records) == expected
    # Nothing is lost: the rest is in quarantine, in the order of its file.
    for name in "abc":
        parts = [r.record for r in records.where(records.file_name == f"{name}.csv").orderBy("record_no").collect()]
        assert "\n".join(parts) + "\n" == (tmp_path / f"{name}.csv").read_text()


def test_sound_files_are_read_as_usual(spark, tmp_path):
    write(tmp_path, a=[sale(1), sale(2, '"An\nna"'), "cut,short", 'cut,"short\nin two', 'lines"', "", sale(3)], b=[])
    (tmp_path / "c.csv").write_text("")
    (tmp_path / "d.csv").write_bytes(f"{HEADER}\r\n{sale(4)}\r\n".encode())
    assert sorted(read_damaged_csv_records(spark, str(tmp_path)).collect()) == sorted(read_csv_records(spark, str(tmp_path)).collect())


def test_damage_is_bounded_in_files_of_many_blocks(spark, tmp_path):
    # Made-up records, a third of them over several lines, and one open quote.
    quote_at = 700
    sales = [sale(i, '"An\nna"' if i % 3 == 0 else "Ann") for i in range(2000)]
    write(tmp_path, a=[('"' if i == quote_at else "") + s for i, s in enumerate(sales)])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        records = read_damaged_csv_records(spark, str(tmp_path))
        assert sorted(r.id for r in well_formed(parse_export_records(records)).select("id").collect()) == [i for i in range(2000) if i != quote_at]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_lines_are_parsed_once(spark, tmp_path):
    write(tmp_path, a=[sale(1), sale(2)])
    marked = _marked_lines(spark, str(tmp_path), False)
    assert {"span", "fits"} <= set(marked.columns)
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("Generate inline") == 1
