from quarry.functions.text import access_line_bytes
from quarry.sources.files import write_csv


def test_csv_keeps_text(spark, tmp_path):
    texts = [None, "", " a ", "\x01b", "b", "c\x01", 'say "x"', '"', "\\", '\\"', "x,y", "\t", "été", "#"]
    rows = [(i, text) for i, text in enumerate(texts)]
    back = write_csv(spark.createDataFrame(rows, "id long, text string"), f"{tmp_path}/out")
    assert sorted(map(tuple, back.collect())) == rows


def test_byte_counts_beyond_any_number_are_null(spark):
    # A log line made up for the test.
    line = 'h - - [01/Mar/2023:00:00:00 +0000] "GET / HTTP/1.0" 200 ' + "9" * 30
    assert spark.createDataFrame([(line,)], "line string").select(access_line_bytes("line")).first()[0] is None
