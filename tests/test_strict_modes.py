"""Strict validation raises on the first failing check, in the fixed order."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from threadwork.operators import migrate, validate
from threadwork.operators.constraints import ConstraintViolation, check_constraints
from threadwork.plans import jobs
from threadwork.sources.store import TableStore
from threadwork.sources.tables import read_forum, read_legacy


def test_validation_raises_on_the_first_failure_in_order(spark):
    legacy = read_legacy(spark, data_dir("odd"))
    report = validate.validate_migration(legacy, migrate.migrate(legacy))
    rows = {r.check_name: r for r in report.collect()}
    first = next(n for n in validate.CHECK_ORDER if not rows[n].ok)
    with pytest.raises(validate.ValidationFailed, match=f"^{first}:"):
        validate.validate_migration(legacy, migrate.migrate(legacy), strict=True)


def test_comment_shortfall_equals_the_quarantined_comments(spark):
    legacy = read_legacy(spark, data_dir("sf0.01"))
    report = {r.check_name: r for r in
              validate.validate_migration(legacy, migrate.migrate(legacy)).collect()}
    lost = migrate.unmigrated_legacy_rows(legacy).where("table_name = 'bad_comments'").count()
    assert report["comments"].expected - report["comments"].actual == lost
    assert report["posts"].ok == (migrate.unmigrated_legacy_rows(legacy)
                                  .where("table_name = 'bad_posts'").count() == 0)


def test_strict_rule_report_on_drifted_tables(spark):
    forum = read_forum(spark, data_dir("sf0.01"))
    report = check_constraints(forum)
    assert sum(r.violations for r in report.collect()) > 0
    with pytest.raises(ConstraintViolation):
        check_constraints(forum, strict=True)


def test_rejected_load_publishes_nothing(spark, out_dir):
    root = os.path.join(out_dir, "store")
    with pytest.raises(ConstraintViolation):
        jobs.migrate_legacy(spark, data_dir("odd"), store_root=root)
    assert TableStore(spark, root).latest() is None
