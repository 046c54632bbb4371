SELECT language_id, language_desc FROM c_languages
