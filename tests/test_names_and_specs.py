"""Column renames, layer specifications and bronze layout."""

import pytest
from layerlake.spec import clean_name, spatial_tail_columns


@pytest.mark.parametrize(
    "src,out",
    [
        ("SIZE_", "SIZE"),
        ("SIZE_CLASS", "SIZECLASS"),
        ("CREATED_DATE", "CREATIONDATE"),
        ("UPDATED_DATE", "EDITDATE"),
        ("CREATED_USER", "CREATOR"),
        ("UPDATED_USER", "EDITOR"),
        ("LAST_UPDATED_DATE", "LAST_EDITDATE"),
        ("created_date", "CREATED_DATE"),
    ],
)
def test_clean_name(src, out):
    assert clean_name(src) == out


def test_tail_orders():
    bronze = spatial_tail_columns(silver=False)
    silver = spatial_tail_columns(silver=True)
    assert len(bronze) == 39 and sorted(bronze) == sorted(silver)
    assert bronze.index("AREA") < bronze.index("LENGTH") and silver.index("LENGTH") < silver.index("AREA")
    assert silver.index("REGIONALSERVICECENTER") < silver.index("AGRESERVE")
