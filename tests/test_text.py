"""Title, year, tag and label parsing on made-up edge cases."""

from pyspark.sql import functions as F

from reelrank.functions.labels import label_value
from reelrank.functions.text import clean_title, normalize_text, title_year

TITLES = [
    ("Heat (1995)", "Heat", 1995),
    ("  Heat   (1995)  ", "Heat", 1995),
    ("Castle, The (a.k.a. Schloss) (1968)", "Castle, The (a.k.a. Schloss)", 1968),
    ("No Year Here", "No Year Here", None),
    ("Odd (95)", "Odd (95)", None),
    ("Trailing (1999) extra", "Trailing (1999) extra", None),
    ("静かな庭 (2001)", "静かな庭", 2001),
]


def test_titles(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "title string")
    got = df.select(clean_title("title").alias("c"), title_year("title").alias("y")).collect()
    assert [(r.c, r.y) for r in got] == [(c, y) for _, c, y in TITLES]


def test_tag_normal_form(spark):
    tags = ["Slow  Burn ", "\tslow burn", "SLOW　BURN", "   ", "Émouvant"]
    df = spark.createDataFrame([(t,) for t in tags], "tag string")
    got = [r.n for r in df.select(normalize_text("tag").alias("n")).collect()]
    assert got == ["slow burn", "slow burn", "slow burn", "", "émouvant"]


def test_labels(spark):
    labels = ["Never Saw It", " masterpiece ", "GOOD", "Loved it", "5", "", None]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    assert [r.v for r in df.select(label_value("label").alias("v")).collect()] == [0, 5, 4, None, None, None, None]
    assert df.select(label_value(F.col("label"))).schema.fields[0].dataType.simpleString() == "int"
