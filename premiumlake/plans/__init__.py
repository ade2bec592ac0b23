"""The jobs, each a function of (spark, source_dir): load, build, segment, reports,
analyses, lapse model and file replay."""
