SELECT sk_id_curr, target, if(target IS NULL, 'test', 'train') AS origin,
    [UNPACK(coalesce(COLUMNS(lambda name: name NOT SIMILAR TO
        'sk_id_curr|target|name_.*|code_gender|flag_own_.*|.*_type|flag_document_(2|4|5|7|9|10|12|13|14|15|17|19|20|21)'
    ), 0)::DOUBLE)] AS features
FROM applications
