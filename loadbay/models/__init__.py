"""Models that impute missing source values, trained and scored with Spark MLlib.

Every result includes a ``split`` column. Models are fitted on 'train' rows only, 'test' rows are
held out for evaluation, and 'unlabelled' rows have the missing values to impute.
"""
