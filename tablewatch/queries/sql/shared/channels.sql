SELECT * FROM (SELECT dataset, 'chat' AS channel, chat_webhook AS target FROM alert_settings
               UNION ALL SELECT dataset, 'email', email_to FROM alert_settings)
WHERE target <> ''
