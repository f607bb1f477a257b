"""lociform: build and query genomic annotation databases with Spark.

Public variant, score and conservation sources arrive as text (VCF, TSV, CSV,
bedGraph, FASTA).  lociform parses them with built-in Spark expressions, gives
every record a standard variant or position key, removes repeated keys, and
writes zstd Parquet partitioned by contig together with a manifest.  The same
keys let a user's variants be annotated by allele, position, region or gene.

Layout:
  sources/    readers for line tables, VCF, delimited text, bedGraph and FASTA
  functions/  Column expressions (keys, contigs, statistics, text cleaning)
  operators/  DataFrame operators (dedup, interval expansion, liftover, HGVS,
              reference checks, left alignment, annotation joins)
  sinks/      database writer and reader, manifest and checksums, TSV export
  plans/      one build or annotation job per source, composed from the above
  streaming/  Structured Streaming versions of the annotation and frequency jobs
"""

__version__ = "0.1.0"
