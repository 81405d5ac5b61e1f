"""pitchside: turn captured football-site traffic into analytics-ready tables on Spark.

Browser captures (network logs and fetched response bodies) go in; seasons,
monthly fixtures, per-match event documents, work lists and audit rows come out.
Every job is a DataFrame plan over all tournaments, runs and matches at once.
"""

DEFAULT_SITE_ROOT = "https://www.matchcentre-demo.test"
