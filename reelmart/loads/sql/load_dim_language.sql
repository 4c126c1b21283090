SELECT language_key, language_id, language_name FROM languages
