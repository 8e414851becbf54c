"""Jobs: each reads a source folder, runs transforms, writes what it must and returns a
DataFrame of its result. Every job takes (spark, source_dir) plus keyword parameters."""
