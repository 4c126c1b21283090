SELECT actor_key, actor_id, first_name, last_name, first_name || ' ' || last_name AS full_name
FROM src_actor JOIN actor_keys USING (actor_id)
