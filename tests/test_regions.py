"""Tests for reading and auditing the region lookup CSV."""

import pytest

from newstide.plans.quality import audit_regions
from newstide.sources.regions import DuplicateCodesError, read_region_csv
from tests.support import assert_same_rows, make_table_df

REGIONS_CSV = 'country_code,region_mundo\r\nNA,África\r\nCY,Europa\r\nCY,Asia\r\nIRL," far, ""west"""\r\n'
UNAMBIGUOUS_REGIONS = [("NA", "África"), ("IRL", ' far, "west"')]


@pytest.fixture
def csv_path(tmp_path) -> str:
    (tmp_path / "regions.csv").write_bytes(REGIONS_CSV.encode())
    return str(tmp_path / "regions.csv")


def test_duplicate_codes_fail_by_default(spark, csv_path):
    with pytest.raises(DuplicateCodesError, match="CY"):
        read_region_csv(spark, csv_path)


def test_duplicate_codes_can_be_kept(spark, csv_path):
    regions_df = read_region_csv(spark, csv_path, keep_duplicates=True)
    assert_same_rows(
        regions_df, [*UNAMBIGUOUS_REGIONS, ("CY", "Europa"), ("CY", "Asia")]
    )


def test_override_replaces_all_rows_for_country_code(spark, csv_path):
    overrides = {"CY": "Medio Oriente", "FJ": "Oceanía"}
    assert_same_rows(
        read_region_csv(spark, csv_path, overrides=overrides),
        [*UNAMBIGUOUS_REGIONS, *overrides.items()],
    )


def test_swapped_columns_are_rejected(spark, tmp_path):
    (tmp_path / "regions.csv").write_text("region_mundo,country_code\nAsia,CY\n")
    with pytest.raises(Exception, match="header"):
        read_region_csv(spark, str(tmp_path / "regions.csv"))


def test_audit_finds_unlisted_malformed_and_duplicate_codes(spark, csv_path):
    events_df = make_table_df(
        spark, "news_events", "actiongeo_countrycode", zip(["CY", "CY", "", "na", None])
    )
    expected = [
        ("NA", 1, "África", 0, "ok"),
        ("CY", 2, "Asia|Europa", 2, "duplicate"),
        ("IRL", 1, ' far, "west"', 0, "malformed"),
        ("", 0, None, 1, "unlisted"),
        ("na", 0, None, 1, "unlisted"),
    ]
    assert_same_rows(
        audit_regions(
            read_region_csv(spark, csv_path, keep_duplicates=True), events_df
        ),
        expected,
    )
