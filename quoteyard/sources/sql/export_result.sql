SELECT unnest(['json', 'csv']) AS file_format, * FROM securities_dict
