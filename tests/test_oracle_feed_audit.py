import os

import pytest

from lodestar.jobs import feed_audit
from lodestar.plans import feed_audit_sql as S

from .oracle import assert_same, duck

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(S) if n.endswith("_SQL"))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_audit_matches_independent_sql(spark, data_dir, folder, name):
    d = os.path.join(data_dir, folder)
    assert_same(getattr(feed_audit, name)(spark, d), duck(d), getattr(S, name.upper() + "_SQL"))
