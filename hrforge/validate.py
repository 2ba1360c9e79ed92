"""Command line: run the five-layer statistical validation over a folder of raw tables and exit with
status 1 when the overall verdict fails.

    python -m hrforge.validate /data/hr
"""

from __future__ import annotations

import sys

from hrforge import jobs
from hrforge.session import build_session


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 1:
        print("usage: python -m hrforge.validate <raw_dir>", file=sys.stderr)
        return 2
    spark = build_session("hrforge-validate")
    rows = jobs.statistical_validation(spark, args[0]).collect()
    for r in rows:
        print(f"{r['layer']:<14} {'PASS' if r['passed'] else 'FAIL':<5} failures={r['failures']}")
    overall = next(r for r in rows if r["layer"] == "overall")
    return 0 if overall["passed"] else 1


if __name__ == "__main__":
    sys.exit(main())
