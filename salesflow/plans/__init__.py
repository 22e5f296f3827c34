"""The named jobs.  Each takes a SparkSession and a dataset folder (plus
optional parameters) and returns a lazy DataFrame; jobs that must write files
write them under the session's shared work folder."""
