import unicodedata

import pytest
import regex
from quarry.plans import taxi as tx
from tests.conftest import compare_with_sql


def plain_words(text, synonyms=None, stop=("co", "sons")):
    synonyms = {"labs": "lab"} if synonyms is None else synonyms
    text = unicodedata.normalize("NFKC", regex.sub(r"</?[A-Za-z][^>]*>", " ", text or "")).lower()
    words = [synonyms.get(w, w) for w in regex.findall(r"[\p{L}\p{Nd}]+", text)]
    return [w for w in words if w not in stop]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_operating_hours(spark, scale):
    compare_with_sql(spark, tx.taxi_operating_hours, tx.TAXI_OPERATING_HOURS_SQL, scale)
