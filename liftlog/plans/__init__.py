"""End-to-end jobs over a folder of landed tables.

Every job takes ``(spark, tables_dir)``: the folder holding ``workout_sets``,
``uploads``, ``body_part_map``, ``summary_files``, ``annotations`` and
``model_replies`` as parquet. Jobs that publish a table write it under the
session's shared checkpoint folder and return it read back.
"""
