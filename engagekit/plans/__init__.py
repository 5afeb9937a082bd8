"""The analyses: one function per question, each returning a DataFrame.

Every function takes a ``SocialTables`` (or ``spark, folder``) and keyword
parameters with the defaults of the legacy reports.
"""
