"""The delivery CSV format, byte by byte and read back."""

from lendlens.sources.csv_exports import read_csv_export, write_csv_export
from lendlens.workspace import new_run_dir

COLUMNS = ("postal_code", "region", "city", "street_address", "name", "id")


def test_written_text_and_values_read_back(spark):
    # A branch made up for the test: padding, a quote, line breaks, a missing marker, empty text and a null.
    row = (" 97212 ", None, "NA", "", 'The "Old"\r\n\\ Library, east\n', "L1")
    path = new_run_dir(spark, "csv-test")
    write_csv_export(spark.createDataFrame([row], ", ".join(f"{name} string" for name in COLUMNS)).coalesce(1), path + "/one")
    text = spark.read.text(path + "/one", wholetext=True).first()[0]
    header = ",".join(f'"{name}"' for name in COLUMNS)
    assert text == header + '\n" 97212 ",,"NA","","The ""Old""\r\n\\ Library, east\n","L1"\n'
    back = read_csv_export(spark, "libraries", path + "/one").collect()
    assert [x.asDict() for x in back] == [
        {"id": "L1", "name": 'The "Old"\r\n\\ Library, east\n', "street_address": None, "city": None, "region": None, "postal_code": "97212"}
    ]


def test_every_file_has_a_header(spark):
    path = new_run_dir(spark, "csv-test")
    rows = spark.range(40).selectExpr(*[f"cast(id as string) as {name}" for name in COLUMNS])
    write_csv_export(rows.repartition(3), path + "/many")
    write_csv_export(rows.limit(0), path + "/none")
    assert {x.id for x in read_csv_export(spark, "libraries", path + "/many").collect()} == {str(k) for k in range(40)}
    assert read_csv_export(spark, "libraries", path + "/none").count() == 0
