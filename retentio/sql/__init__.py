"""DuckDB SQL stating, independently of the Spark plans, what the analyses return.

Each ``<name>.sql`` file is a self-contained query over the tables
``payments``, ``payment_reexports`` and ``coupons`` registered as views,
named for what it computes. The SQL follows the definitions of the analyses
with plain window functions and ``arg_min``/``arg_max``; the Spark plans
split hot customers, pre-aggregate and avoid windows over customers, so
running both and comparing the rows checks the Spark side.
"""

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def read_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    with open(os.path.join(_HERE, name + ".sql"), encoding="utf-8") as f:
        return f.read()
