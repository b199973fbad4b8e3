"""Jobs over the raw exports of a customer-feedback survey platform.

Each public function takes ``(spark, data_dir)`` where ``data_dir`` holds one
Parquet dataset per raw table (``surveys``, ``survey_questions``, ``contacts``,
``distributions``, ``survey_responses``, ``response_answers``,
``offline_responses``, ``response_files``) and returns a DataFrame.
"""
