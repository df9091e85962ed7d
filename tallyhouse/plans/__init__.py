"""Report and job plans: each is a function of a Spark session and a table folder."""
