"""Jobs: one function per report, taking (spark, extract_dir).

A job reads the raw tables it needs from an extract folder (see
`contrail.sources.extracts`), types them and applies the report from
`contrail.plans`. It returns the result DataFrame without running it; the
caller decides whether to write, show or count it.
"""
