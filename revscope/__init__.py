"""revscope: product-review analytics on Spark.

Subpackages: ``sources`` (schemas, export readers, tables), ``functions``
(column expressions: labels, scoring, tokenizing), ``operators`` (DataFrame
transformations: ranking, keywords, quality, profiles, estimates, numbering,
modelling), ``plans`` (jobs over a data folder, with reference SQL) and
``streaming`` (the same jobs over files that keep landing).
"""
