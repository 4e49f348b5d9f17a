"""Repairs of counties, organization types and ZIP codes on a few rows."""

from datetime import datetime

from foodlens.operators.partners import partner_resubmission_changes
from foodlens.operators.repairs import org_type_spellings, standardize_inputs, zip_code_repair
from foodlens.sources.schemas import (COUNTY_CENSUS, COUNTY_CENSUS_YEARLY, PARTNER_ORGS, ZIP_INDICATORS,
                                      ZIP_INDICATORS_YEARLY)


def rows(spark, schema, *given):
    """Rows that name only the columns they are about."""
    return spark.createDataFrame([tuple(g.get(f) for f in schema.fieldNames()) for g in given], schema)


def collected(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns or df.columns).collect())


def test_org_type_spellings(spark):
    kinds = ["Food Pantry", "food-pantry ", "food-pantry ", "food_pantry", "mutual_aid", "", None]
    partners = rows(spark, PARTNER_ORGS, *[{"partner_id": i, "org_type": k} for i, k in enumerate(kinds)])
    assert sorted(map(tuple, org_type_spellings(partners).collect()), key=str) == sorted(
        [("Food Pantry", 1, "food_pantry"), ("food-pantry ", 2, "food_pantry"), ("mutual_aid", 1, None), ("", 1, None)], key=str)


def test_zip_code_repair(spark):
    now = rows(spark, ZIP_INDICATORS, *[{"zip_code": z} for z in ("512", "512", "00512", "0512", " 512", "12345", "5a")])
    years = rows(spark, ZIP_INDICATORS_YEARLY, *[{"zip_code": z, "year": y} for z, y in (("00512", 2020), ("00512", 2021), ("7", 2020))])
    assert collected(zip_code_repair(now, years)) == [
        ("zip_indicators", "0512", "00512", 1, 1, 2), ("zip_indicators", "512", "00512", 1, 1, 2),
        ("zip_indicators_yearly", "7", "00007", 1, 0, 0)]


def test_standardized_feeds_stay_as_they_are(spark, scratch_dir):
    tables = {
        "county_census": rows(spark, COUNTY_CENSUS, {"county_name": "Ærø"}, {"county_name": "Bo"}, {"county_name": "bo"}),
        "county_census_yearly": rows(spark, COUNTY_CENSUS_YEARLY, *[{"county_name": c, "year": 2020} for c in (" ærø", "BO", "bo", "Nowhere")]),
        "zip_indicators": rows(spark, ZIP_INDICATORS, {"zip_code": "512", "county": "ÆRØ "}, {"zip_code": "123456"}),
        "partner_orgs": rows(spark, PARTNER_ORGS, {"partner_id": 1, "org_type": "Food Bank", "county": "Bo"}, {"partner_id": 2, "org_type": "x"}),
    }
    first = standardize_inputs(tables, f"{scratch_dir}/1")
    assert collected(first) == [
        ("county_census_yearly", "county_name", 4, 2, 1), ("partner_orgs", "county", 2, 0, 0), ("partner_orgs", "org_type", 2, 1, 1),
        ("zip_indicators", "county", 2, 1, 0), ("zip_indicators", "zip_code", 2, 1, 1)]
    written = {name: spark.read.parquet(f"{scratch_dir}/1/{name}.parquet") for name in tables}
    assert collected(written["county_census_yearly"], "county_name") == [("Bo",), ("Nowhere",), ("bo",), ("Ærø",)]
    assert set(collected(written["zip_indicators"].fillna("-"), "zip_code", "county")) == {("00512", "Ærø"), ("123456", "-")}
    # Keys may coincide after a repair, so only rows without that are standardized again.
    again = standardize_inputs({n: written[n] for n in ("county_census", "partner_orgs", "zip_indicators")}, f"{scratch_dir}/2")
    assert {r.repaired for r in again.collect()} == {0}


def test_resubmission_changes(spark):
    def sent(partner, day, budget, volunteers=1, name="n"):
        return {"partner_id": partner, "partner_name": name, "annual_budget_usd": budget, "volunteers": volunteers, "submitted_at": day}

    days = [datetime(2023, 1, d) for d in (1, 2, 3)]
    partners = rows(spark, PARTNER_ORGS,
                    sent(1, days[0], 5), sent(1, days[0], 5), sent(1, days[1], -1), sent(1, days[2], None, name="new"),
                    sent(2, days[0], 5), sent(2, days[1], 6), sent(2, days[2], 5),  # taken back
                    sent(3, days[0], None), sent(3, days[1], None, name="other"), sent(4, days[0], 5))
    got = partner_resubmission_changes(partners).collect()
    assert [(r.partner_id, r.partner_name, r.submissions, r.first_budget_usd, r.last_budget_usd) for r in got] == [(1, "new", 3, 5, None)]
    assert (got[0].first_submitted_at, got[0].last_submitted_at) == (days[0], days[2])
