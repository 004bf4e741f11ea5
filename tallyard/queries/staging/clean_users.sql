SELECT trim(user_id, ' ') AS user_id,
       trim(full_name, ' ') AS full_name,
       lower(trim(email, ' ')) AS email,
       trim(role, ' ') AS role,
       nullif(trim(COLUMNS('manager_user_id|region|team'), ' '), ''),
       hire_date,
       is_active
FROM crm_users
