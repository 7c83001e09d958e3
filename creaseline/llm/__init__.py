"""Text preprocessing operators for language model training.

Every operator is a function of DataFrames, and all follow the same conventions:

* A *word* is a sequence of characters other than space, tab and ASCII line breaks. Null text has no words.
* IDs are integers. They may be null or duplicated; each operator documents how it handles those cases.
* Columns that an operator does not read never affect its behaviour. When input columns are passed through,
  an output column overwrites an input column of the same name.
* Empty input produces an empty result with the usual schema.
* Intermediate results are written under ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.

Nothing else in the library depends on this package.
"""
