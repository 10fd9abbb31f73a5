import re
from pathlib import Path

from tests.support import land_json

README = Path(__file__).parents[1] / "README.md"


def test_first_readme_example_runs(spark, tmp_path):
    namespace = {}
    exec(
        re.search(r"```python\n(.*?)```", README.read_text(), re.DOTALL).group(1),
        namespace,
    )
    orders = [
        {"shop": "a", "quantity": 2},
        {"shop": "a", "quantity": "3"},
        {"quantity": 9},
    ]
    land_json(tmp_path / "in", orders)
    sales_df = namespace["run_orders"](
        spark, str(tmp_path / "in"), str(tmp_path / "store")
    )
    assert dict(sales_df.collect()) == {"a": 5}
